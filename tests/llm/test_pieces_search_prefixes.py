"""Token pieces, ranked search and the prefix trie on small made-up rows, against the library or brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamtally.llm import lexical, pieces, prefixes

# Made up for the tests: control strings, long runs, lone marks and several alphabets.
ODD_TEXTS = [None, "", " ", "   ", "a", " a  b ", "\n" * 5000, " " * 100_001, "=" * 3333, "ab" * 20_000, "</s><unk><0x41>", "▁▁ ▁", "é日本語🙂", "\x00\x7f�", "The the THE in"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())


def test_pieces_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for alphabet in ("ab ", "the in", " ▁x", "é日🙂a ", "=\n 01") for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as ids")
    got = {r.id: r for r in pieces.decode_ids(pieces.encode_texts(docs, pieces.model_path()), pieces.model_path()).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[number].ids == ids and got[number].text == library.decode(ids)


def test_pieces_of_no_documents(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), pieces.model_path()).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def brute_ranking(docs, items, top):
    counts = [(i, terms_of(text)) for i, text in docs]
    known = [c for _, c in counts if c]
    length, holding = sum(c.total() for c in known), Counter(t for c in known for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(known) + 2) / (2 * n + 1))) for t, n in holding.items()}
    rows = []
    for item, text in items:
        found = []
        for doc, c in counts:
            size = 75 + 25 * c.total() * len(known) // length
            score = sum(n * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * size)) for t, n in terms_of(text).items() if t in c)
            found += [(-score, doc)] * (score > 0)
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = ["the", "The", "ΣΑΣ", "σας", "b2b", "é", *(f"w{i}" for i in range(40))]
    text = lambda n: rng.choice((" ", ", ", "_")).join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, text(rng.choice((1, 5, 60)))) for i in range(150)] + [(150, None), (151, ""), (152, "!? _"), (153, "w1 " * 20_000), (7, "w1 w2"), (7, "w1 w2")]
    items = [(i, text(12)) for i in range(12)] + [(12, None), (13, "..."), (14, "unheard"), (15, "the the the w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as n").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "'x' as term")
    want = brute_ranking(docs, items, 20)
    assert sorted(map(tuple, lexical.ranked(table, asked).collect())) == want
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 40)  # several blocks of queries give the same
    assert sorted(map(tuple, lexical.ranked(table, asked).collect())) == want


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked(docs.limit(0), items).collect() == lexical.ranked(docs, items.limit(0)).collect() == []


def test_shared_sums_give_each_query_its_terms():
    rng = random.Random(2)
    queries = {q: Counter(rng.choice(range(30)) for _ in range(rng.randrange(1, 25))) for q in range(20)}
    plan = lexical.SearchPlan({q: dict(own) for q, own in queries.items()})
    part = np.array([3 ** (i % 20) for i in range(len(plan.terms))])
    scores = plan.scores(np.arange(len(part)), np.zeros(len(part), np.int64), part, 1)[:, 0]
    value = dict(zip(plan.terms.tolist(), part.tolist()))
    assert scores.tolist() == [sum(value[t] * n for t, n in own.items()) for own in queries.values()]
    assert len(plan.sums) + sum(map(len, plan.members)) < sum(own.total() for own in queries.values())


def brute_trie(conversations):
    members, children, leaves, told = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            told[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    ends = {p: ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(p)) for p, own in members.items()}
    return sorted(((min(own), len(p), min(members[p[:-1]]) if p else -1, len(own), children[p], leaves[p], told[p], hashlib.sha256(ends[p].encode()).hexdigest())
                   for p, own in members.items()))


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    turn = lambda: (rng.choice(("user", "assistant", "")), rng.choice(("", "a", "bé", "c🙂c")))
    base = [turn() for _ in range(70)]
    lengths = (0, 1, 3, 7, 8, 9, 16, 17, 40, 70)
    talks = {c: base[:rng.choice(lengths)] + [turn() for _ in range(rng.choice((0, 0, 1, 3, 20)))] for c in range(120)}
    rows = [(c, place if place else None, role or None, text or None) for c, turns in talks.items() for place, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as above")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefixes.prefix_trie(table, ids).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, got)) == brute_trie(talks)


def test_trie_of_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
