"""Corpus operators on small made-up rows: odd texts, ties, repeated rows, empty tables, and brute-force versions."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import chat, decontaminate, neardup, neighbours, packing, pagetext, quality, shards, toxicity, urlrules

DOCS = "doc_id long, text string, a string, label int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnst") + str(rng.randrange(30)) for _ in range(n))


def docs(spark, rows):
    """Documents with columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE  two"), (5, "é " * 3)]
    for family in range(8):
        words = prose(family, rng.choice((6, 40, 200))).split()
        for _ in range(12):
            own = [w if rng.random() > rng.choice((0, 0.01, 0.05)) else "changed" + str(rng.randrange(99)) for w in words]
            rows.append((len(rows), " ".join(own)))
    sets, of = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for i in of:
            for j in of:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    of[i] = of[j] = min(of[i], of[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs(spark, [*rows, (None, rows[9][1]), rows[9]])).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), of[i], of[i] == i) for i in of}


def test_leftover_families_are_joined_in_blocks(spark):
    sets = [np.array(s, np.uint64).tobytes() for s in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [9, 10], [7])]
    rows = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "node long, component long, shingles binary").toPandas()
    assert neardup._join_components(75)(rows).values.tolist() == [[0, 1]]


def test_quality_tells_held_out_prose_from_junk(spark):
    rows = [(i, prose(i, 50) if i % 2 else prose(i, 25).replace(" ", "### ")) for i in range(120)]
    known = docs(spark, rows[:80]).select("doc_id", quality.text_statistics("text").alias("statistics"))
    model = quality.fit_quality(known.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    scored = docs(spark, [*rows[80:], (None, None), (500, ""), (501, "x" * 3_000_000)]).select("doc_id", quality.quality_score(model, quality.text_statistics("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    assert all((r.s >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id is not None and r.doc_id < 500)
    for learned, score in ((known.limit(4), 5 / 6), (known.limit(0), 1 / 2)):  # one class alone, and no labels at all
        model = quality.fit_quality(learned.withColumn("quality", F.lit(1)))
        assert [r.s for r in known.limit(2).select(quality.quality_score(model).alias("s")).collect()] == [pytest.approx(score)] * 2


def test_toxicity_of_held_out_texts(spark):
    # The insults are made-up words.
    rows = [(i, prose(i, 40) + (" gromblish you snarfek" if i % 4 == 0 else " kindly")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(140)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, rows), labels)
    got = docs(spark, [*rows[140:], (900, None), (901, "")]).select("doc_id", toxicity.toxicity(model).alias("t")).collect()
    assert all((r.t.score >= 0.3) == (r.doc_id % 4 == 0) for r in got if r.doc_id < 900)
    assert all(r.t.score < 0.3 and not r.t.evidence for r in got if r.doc_id >= 900)


def test_rare_toxic_words_count_when_classes_are_of_one_size(spark):
    # The insults are made-up words.
    rows = [(i, prose(i, 40) + ((" gromblish" if i < 20 else " snarfek") if i % 2 == 0 else " kindly")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, rows), labels)
    scores = docs(spark, [(900, "you gromblish"), (901, "kindly")]).select("doc_id", toxicity.toxicity(model)["evidence"].alias("e")).collect()
    assert {r.doc_id: {i for i in r.e if i < 20 and i % 2 == 0} for r in scores} == {900: set(range(0, 20, 2)), 901: set()}


def test_only_copies_of_an_example_are_merged(spark):
    shared, word = " ".join(prose(1, 30).split()), "gromblish"  # a made-up insult
    texts = [word, f"{word} you", f"you {word}", word, *(f"{shared} {prose(i, 60)} {word}" for i in range(2, 12)), *([f"{prose(50, 60)} {word} {i}" for i in range(4)])]
    rows = [*enumerate(texts), *((i, prose(i, 40)) for i in range(100, 140))]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, rows), labels)
    assert [i for i in model.ids.tolist() if i < 100] == [0, 1, 2, *range(4, 15)]


def test_block_max_search_equals_all_products():
    rng = np.random.default_rng(1)
    dense = rng.random((300, 20)) * (rng.random((300, 20)) < 0.2)
    dense[17] = dense[200]
    index = toxicity.BlockMaxIndex.of([(np.flatnonzero(v), v[v > 0]) for v in dense], 20)
    for q in rng.random((30, 20)) * (rng.random((30, 20)) < 0.3):
        scores = dense @ q
        want = [i for i in np.lexsort((np.arange(300), -scores.round(12))) if scores[i] > 0][:10]
        found, cosines = index.nearest(np.flatnonzero(q), q[q > 0], 10)
        assert np.allclose(cosines, scores[want])


def test_contamination_equals_brute_force(spark):
    item = prose(1, 30)
    words = item.split()
    items = spark.createDataFrame([("b", item), ("a", " ".join(words[5:25])), ("short", "Only, three words"), ("none", None), ("one", "é")], "item_id string, text string")
    rows = [(0, None), (1, "..."), (2, prose(2, 50)), (3, prose(3, 20) + " " + " ".join(words[3:18]).upper() + "! " + prose(4, 9)), (4, " ".join(words[:9])),
            (5, "x only three WORDS y only three"), (6, "É é"), (3, "only three words")]
    got = [tuple(r) for r in decontaminate.contamination(docs(spark, rows), items).collect()]
    assert sorted(got) == [(0, 0, 0, []), (1, 0, 0, []), (2, 50, 0, []), (3, 3, 3, ["short"]), (3, 44, 15, ["a", "b"]), (4, 9, 0, []), (5, 7, 3, ["short"]), (6, 2, 1, ["one"])]


def test_random_contamination_equals_brute_force(spark):
    """Words run over several alphabets and marks; a Greek sigma looks different at the end of a word."""
    rng = random.Random(6)
    words = ["ΟΔΟΣ", "οδοσ", "ΟΔΟς", "Σ", "ß", "ẞ", "ﬁ", "İ", "ı", "K", "é", "É", "a1", "A1", "b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice((".", " ", "·", "-", "\n")) for _ in range(n))
    items = {i: text(rng.choice((1, 3, 9, 10, 14, 30))) for i in range(25)}
    rows = []
    for d in range(60):
        item = items[rng.randrange(25)]
        at = rng.randrange(len(item))
        rows.append((d, text(8) + item[at:at + rng.randrange(80)].swapcase().swapcase() + " " + text(5)))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(lower))
    want = []
    for d, t in rows:
        own, hit, named = split(t), set(), set()
        for i, sought in items.items():
            sought = split(sought)
            n = min(len(sought), 10)
            windows = {tuple(sought[j:j + n]) for j in range(len(sought) - n + 1)}
            for j in range(len(own) - n + 1):
                if tuple(own[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    named.add(str(i))
        want.append((d, len(own), len(hit), sorted(named)))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted(map(tuple, decontaminate.contamination(docs(spark, rows), table).collect())) == want


def test_contaminated_documents_without_an_id_are_dropped(spark, tmp_path):
    item = prose(1, 30)
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "x " + item), (None, prose(2, 30)), (1, item), (2, prose(3, 30)), (3, None)]
    left = corpus_pipeline.drop_contaminated(spark, docs(spark, rows), str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in left} == {rows[1], rows[3], rows[4]}


@pytest.mark.parametrize("share", [0.0, 0.024, 0.026, 0.05])
def test_cuts_with_one_frequent_text_equal_brute_force(spark, share):
    rng = np.random.default_rng(3)
    sizes = np.exp(rng.normal(7, 1.2, 50_000)).astype(int) + 16
    sizes[20_000] += int(share * sizes.sum())
    keys = np.sort(rng.integers(-2**63, 2**63 - 1, 50_000))
    cuts = shards.minimax_cuts(spark.createDataFrame(pd.DataFrame({"key": keys, "size": sizes})), 40)
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def feasible(capacity):
        at = 0
        for _ in range(40):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        return at == len(sizes)
    low, high = int(sizes.max()), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    borders = np.searchsorted(keys, cuts, side="right").tolist()
    assert len(cuts) < 40 and max(np.diff(ends[[0, *borders, len(sizes)]])) == low


def test_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = packing.TokenIds(os.environ["TOKENIZER_DIR"])
    for text in (" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 30_000 + "b"):
        assert np.frombuffer(ids.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_shards_are_as_even_as_can_be(spark):
    rng = random.Random(5)
    rows = [(i, None if i == 7 else "same" if i % 3 == 0 else "x" * rng.randrange(400) + str(i % 90)) for i in range(400)]
    got = shards.sharded(docs(spark, rows), 7).collect()
    sizes, slots, of_text = {}, {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        of_text.setdefault(dict(rows)[r.doc_id] or "", set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in of_text.values())
    keyed = docs(spark, rows).select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("k"), (F.octet_length(F.coalesce("text", F.lit(""))) + 16).alias("s"))
    groups = [r.s for r in keyed.groupBy("k").agg(F.sum("s").alias("s")).orderBy("k").collect()]

    def needed(capacity):
        n, room = 1, capacity
        for g in groups:
            n, room = (n, room - g) if g <= room else (n + 1, capacity - g)
        return n
    assert max(sizes.values()) == next(c for c in range(max(groups), sum(groups) + 1) if needed(c) <= 7)
    assert shards.sharded(docs(spark, []), 7).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    rows = [(i, prose(i, 10 + 37 * i % 900)) for i in range(60)] + [(100, None), (101, ""), (102, "a  b \n c   d  "), (103, "<|endoftext|> é ü"), (104, prose(9, 4000)),
            (105, "a<|endoftext|>b"), (106, "one <|endoftext|>  two <|endoftext|>")]
    got = packing.packed_documents(docs(spark, rows)).toPandas()
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and set(own.length[1:]) <= {1024}
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 1024) + 1


def test_chat_round_trip_and_best_branch(spark):
    texts = ["</s>[INST] ok [/INST]", "\\<|im_end|>\\\\", "<", "|im_sep|>", None, "[\\INST]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame([*rows, (2, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows)
    loss = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and got[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns) == (6, len(loss), 1)
    tree = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 9.0), (1, 5, 4, 8.0), (1, 6, 99, 0.0), (1, 7, 8, 50.0), (1, 8, 7, 50.0)]
    messages = spark.createDataFrame([(c, m, p, "user", str(m), s) for c, m, p, s in tree],
                                     "conv_id long, message_id long, parent_id long, role string, text string, score double")
    best = chat.best_branches(messages, 2).orderBy("branch", "place").collect()
    assert [(r.branch, r.text) for r in best] == [(1, "1"), (1, "3"), (1, "4"), (1, "5"), (2, "1"), (2, "2")]


def test_messages_without_a_conversation_are_left_out(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert [r.conv_id for r in chat.conversation_digests(turns).collect()] == [1]


def test_longest_url_rule_decides(spark):
    rules = urlrules.prefix_rules(spark.createDataFrame([("org", "/", "allow"), ("b.org", "/en/1", "block")], "host string, path string, verdict string")).unionByName(
        urlrules.pattern_rules(spark.createDataFrame([(r"\bads\b", "ads", "block")], "pattern string, word string, verdict string")))
    urls = ["http://x.B.org/en/12?q", "http://ab.org/en/1", "https://b.org", None, "b.org/en/1", "http://ads.com/", "http://b.org/en/1", "http://b.org/en/1"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = urlrules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.rule, r.verdict) for r in got] == [
        ("x.b.org", "b.org/en/1", "block"), ("ab.org", "org/", "allow"), ("b.org", None, "allow"), ("", None, "allow"), ("", None, "allow"),
        ("ads.com", None, "block"), ("b.org", "b.org/en/1", "block"), ("b.org", "b.org/en/1", "block")]


def test_page_text(spark):
    site = "<div>Welcome</div><nav>menu</nav><p>{}</p><div>Imprint</div>"
    rows = [(1, "http://a.b/1", "<h1>No</h1><article><h1>A &amp; B</h1><p>x <b>y</b><br>z<div class='comments'>hi<div>ho</div></div></article>"),
            (2, "http://s.t/1", site.format("one")), (3, "http://s.t/2", site.format("two")), (4, None, None), (5, "http://u.v/", "<p>alone"), (6, "http://s.t/3", "")]
    got = {r.page_id: r.text for r in pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert (got[1], got[4], got[5], got[6]) == ("A & B\nx y z", "", "alone", "")
    assert got[2].endswith("one") or "one" in got[2]
    assert pagetext.without_shared(["a", "b", "c", "a"], ["b", "a", "x"]) == ["a", "c"]


def test_skipped_parts_end_where_html_ends_them(spark):
    def text(page):
        return pagetext.main_text(spark.createDataFrame([(1, "http://a.b/", page)], "page_id long, url string, html string")).first().text
    assert text("<article><p class='notice'>ad<p>one<ul><li class='share'>like<li>two</ul><div>three<p class='promo'>ad</div>four</article>") == "one\ntwo\nthree\nfour"
    assert text("<body><form id=f><div>top</div><article><p>story<span class='ad'>ad</span></article></form></body>") == "story"
    assert text("<form><p>A long story in a form around the page</p></form><p>end") == "A long story in a form around the page\nend"
    assert text("<p>story and more</p><form>search</form>") == "story and more"


def test_only_whole_class_names_mark_other_parts(spark):
    story = "<article><section class='social-history'>one</section><p class=share-price>two<p class='x share'>ad</article>"
    pages = [f"<div class='{name}'>{story}</div>" for name in ("content has-sidebar", "site no-comments", "sidebar", "menu wide")]
    assert page_texts(spark, [(f"http://{i}.t/", page) for i, page in enumerate(pages)]) == ["one\ntwo"] * 4


def test_articles_keep_sentences_that_others_share(spark):
    pages = [(f"http://s.t/{i}", f"<main><p>Follow us</p><p>story {i} of many</p><p>{'The end' if i % 3 == 0 else f'close {i}'}</p></main>") for i in range(30)]
    want = [f"story {i} of many\n" + ("The end" if i % 3 == 0 else f"close {i}") for i in range(30)]
    assert page_texts(spark, pages) == want


def page_texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    got = pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    return [r.text for r in sorted(got)]


def test_copies_of_a_page_keep_their_text(spark):
    site = "<div>Welcome</div><p>{}</p><p>{}</p>"
    copies = [(f"http://s.t/a?page={i}", site.format("a long story", "its end")) for i in range(12)]
    assert page_texts(spark, copies) == ["Welcome\na long story\nits end"] * 12
    near = [("http://s.t/b", site.format("a long story", "its other end")), ("http://s.t/c", site.format("something else", "and more"))]
    assert page_texts(spark, copies + near) == ["a long story\nits end"] * 12 + ["a long story\nits other end", "something else\nand more"]


def test_site_lines_in_marked_articles_are_found_by_neighbours(spark):
    site = "<nav>menu</nav><main><p>Read our other stories</p><p>{}</p></main><div>Imprint</div>"
    assert page_texts(spark, [(f"http://s.t/{t}", site.format(t)) for t in ("one", "two", "three")]) == ["one", "two", "three"]


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(3000, 8))]
    odd = [None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0], vectors[20]]
    frame = spark.createDataFrame([*enumerate(vectors), *((5000 + 20 * i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 5).toPandas()
    rows, ids = np.array([*vectors, vectors[20]]), np.array([*range(3000), 5100])
    assert set(got.query_id) == {i for i in ids.tolist() if i % 20 == 0} and (got.query_id != got.vec_id).all()
    hits = 0
    for q, own in got.groupby("query_id"):
        scores = rows @ rows[ids.tolist().index(q)]
        scores[ids == q] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:5]]) & set(own.vec_id))
    assert hits >= 0.9 * len(got)
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_hilbert_curve_is_continuous():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
