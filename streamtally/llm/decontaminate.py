"""Benchmark passages in training documents, found by winnowing.

Of the hashes of ``GRAM`` successive words, every run of ``WINDOW - GRAM + 1`` keeps
its smallest. Two texts that share ``WINDOW`` successive words therefore share a
kept hash, so joining the kept hashes of documents and benchmark items misses no
shared window. Texts with a common hash are then compared window by window, and
matches are extended to the words they cover.

Everything is DataFrame expressions. Equal texts are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved
from streamtally.sources.tables import read_table

WINDOW = 10
GRAM = 4

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words: runs of a-z, A-Z (lower-cased), digits and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def folded_words_of(text: Column) -> Column:
    """The same number of words with every letter upper-cased, which is faster and equates no fewer words.

    Lower-casing would not do: how it writes a Greek sigma depends on what follows the word.
    """
    return F.array_remove(F.split(F.upper(F.coalesce(text, F.lit(""))), _UPPER_SEPARATORS), "")


def with_runs(df: DataFrame, column: str, length: int, combine, name: str) -> DataFrame:
    """``df`` with ``name``: ``combine`` over every run of ``length`` successive elements of ``column``.

    Runs double in each step, so ``combine`` is called a few times per element, not ``length`` times.
    Explode the result with an outer generator: for the others, Spark infers a filter and would push
    it below these steps, where it repeats all of them.
    """
    df = df.withColumn(name, F.col(column))
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        left = F.greatest(F.size(name) - step, F.lit(0))
        df = df.withColumn(name, F.zip_with(F.slice(name, 1, left), F.slice(name, step + 1, left), lambda x, y: combine(x, y)))
        reach += step
    return df


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``(id, n_words, n_hit, items)``, one row for each row of ``docs``.

    A window is ``window`` successive words of an item, or all words of a shorter item. ``n_hit``
    counts the document's words inside any window of any item, ``items`` holds the ids of the
    items with such windows as sorted strings. Null and wordless texts have no words and no hits;
    null item ids count as ``null``. Rows that repeat an item id are one item.
    """
    def hashed(df: DataFrame, length: int, name: str) -> DataFrame:
        return with_runs(df.withColumn(name, F.transform("words", lambda w: F.xxhash64(w))), name, length, F.xxhash64, name)

    def kept(df: DataFrame, name: str) -> DataFrame:
        """``df`` with the distinct smallest gram hashes of all windows."""
        return with_runs(hashed(df, gram, "grams"), "grams", window - gram + 1, F.least, name).withColumn(name, F.array_distinct(name))

    known = saved(items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(item_text_col).alias("text"))
                  .withColumn("n", F.size(words_of(F.col("text")))).where("n > 0"), "items")
    short = sorted(r["n"] for r in known.where(F.col("n") < window).select("n").distinct().collect())
    lengths = [(n, F.col("n") == n) for n in short] + [(window, F.col("n") >= window)]

    # Items shorter than a window may lie between kept hashes, so all runs of their lengths are marks too.
    folded = known.select("n", folded_words_of(F.col("text")).alias("words"))
    marks = kept(folded.where(F.col("n") >= window), "marks").select(F.explode_outer("marks").alias("mark"))
    for n, fits in lengths[:-1]:
        marks = marks.unionByName(hashed(folded.where(fits), n, "marks").select(F.explode_outer("marks").alias("mark")))
    marks = saved(marks.distinct(), "marks")

    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = kept(docs.select(F.col(id_col).alias("id"), text_key.alias("key"), folded_words_of(F.col(text_col)).alias("words")), "marks")
    for n in short:
        rows = hashed(rows, n, f"runs_{n}")
    marked = saved(rows.select("id", "key", F.size("words").cast("long").alias("n_words"),
                               F.concat("marks", *[f"runs_{n}" for n in short]).alias("marks")), "marked")
    suspects = saved(marked.select("key", F.explode_outer("marks").alias("mark")).join(marks, "mark", "left_semi").select("key").distinct(), "suspects")

    texts = saved(docs.select(F.col(text_col).alias("text"), text_key.alias("key")).join(suspects, "key", "left_semi")
                  .groupBy("key").agg(F.first("text").alias("text")), "texts")
    found = None
    for n, fits in lengths:
        sought = hashed(known.where(fits).select("item", words_of(F.col("text")).alias("words")), n, "runs")
        sought = sought.select("item", F.explode_outer("runs").alias("run")).distinct()
        seen = hashed(texts.select("key", words_of(F.col("text")).alias("words")), n, "runs").select("key", F.posexplode_outer("runs").alias("start", "run"))
        part = seen.join(sought, "run").select("key", "start", F.lit(n).alias("length"), "item")
        found = part if found is None else found.unionByName(part)
    found = saved(found, "hits")
    spans = found.groupBy("key", "start").agg(F.max("length").alias("length"))
    before = F.max(F.col("start") + F.col("length")).over(W.partitionBy("key").orderBy("start").rowsBetween(W.unboundedPreceding, -1))
    covered = F.greatest(F.col("start") + F.col("length") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hits = spans.select("key", covered.alias("covered")).groupBy("key").agg(F.sum("covered").alias("n_hit"))
    named = found.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (marked.select("id", "key", "n_words").join(hits.join(named, "key"), "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark, base: str) -> DataFrame:
    """Every document's words inside benchmark passages, with a digest of the items they come from."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
