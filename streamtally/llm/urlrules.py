"""Allow and block rules for web addresses.

A rule is a host with a path prefix, or a regular expression over ``host + path``
with a word that every match contains. Each rule is filed under the rarest of its
literal words, counted over the addresses at hand. An address looks up only its own
words, so it meets the few rules that could fit it, and only those run their
regular expressions.

Everything is DataFrame expressions; distinct addresses are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "rule string, pattern string, words array<string>, rank int, verdict string"

_WORD = "[^a-z0-9]+"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def prefix_rules(rules: DataFrame) -> DataFrame:
    """Rules from ``(host, path, verdict)``: the host and its subdomains, and paths that begin with ``path``.

    A longer rule outranks a shorter one, and any of them outranks a pattern rule.
    """
    quoted = lambda c: F.regexp_replace(c, r"([^A-Za-z0-9_\x{80}-\x{10FFFF}])", r"\\$1")
    # The last word of the path may go on in the address, so it can't be looked up.
    whole = F.concat("host", F.lit("/"), F.regexp_replace("path", r"[A-Za-z0-9]+\z", ""))
    return rules.select(
        F.concat("host", "path").alias("rule"),
        F.concat(F.lit(r"\A(?:[^/]*\.)?"), quoted(F.col("host")), quoted(F.col("path"))).alias("pattern"),
        _words(whole).alias("words"),
        (F.length("host") + F.length("path")).alias("rank"), "verdict")


def pattern_rules(rules: DataFrame) -> DataFrame:
    """Rules from ``(pattern, word, verdict)``; every match of ``pattern`` has ``word`` between other characters than a-z and 0-9."""
    return rules.select(F.lit(None).cast("string").alias("rule"), "pattern", F.array("word").alias("words"),
                        F.lit(-1).alias("rank"), "verdict")


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), _WORD), lambda w: w != ""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, in place of columns of these names.

    The fitting rule of the highest rank decides; between equals, block wins, then the
    first in order of text. ``rule`` is null where a pattern rule or ``default`` decides. Null
    addresses and those without ``://`` have an empty host and path and get ``default``.
    Rules without a literal word are tried on every address.
    """
    own = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in own]
    placed = pages.withColumn("_host", url_host(F.col(url_col))).withColumn("_path", url_path(F.col(url_col))).select(*kept, "_host", "_path")
    addresses = placed.groupBy("_host", "_path").agg(F.lit(1).alias("_one")).select("_host", "_path")
    address = F.concat("_host", "_path")
    # The empty word stands for rules that have none of their own.
    looked_up = addresses.select("_host", "_path", F.explode(F.array_union(_words(address), F.array(F.lit("")))).alias("word"))
    numbered = rules.withColumn("rule_id", F.xxhash64("pattern", "verdict", "rank"))
    wanted = numbered.select("rule_id", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    frequency = looked_up.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (wanted.join(frequency, "word", "left").groupBy("rule_id")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("key")).select("rule_id", F.col("key.word").alias("word")))
    filed = numbered.join(rarest, "rule_id").select("word", "pattern", "rank", "rule", "verdict")
    fitting = looked_up.join(filed, "word").where(F.expr("rlike(concat(_host, _path), pattern)"))
    order = F.struct("rank", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    decided = fitting.groupBy("_host", "_path").agg(F.max(order).alias("best"))
    return (placed.join(decided, ["_host", "_path"], "left")
            .select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
