"""Parsing of the access log's fixed line format and of logfmt application lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access line: TS level=L method=M url=U status=SSS duration=Dms, single spaces.
ACCESS_LINE = r"\A\S+ level=\S+ method=\S+ url=\S+ status=\d{3} duration=\d+ms\z"
# ISO-8601 date-time that carries its offset, fraction optional.
ISO_WITH_OFFSET = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# logfmt pair: key of non-space, non-'=' characters, '=', then a double-quoted
# value with backslash escapes or a run of non-space characters (maybe empty).
# Possessive repeats keep a match from recursing once per character.
LOGFMT_PAIR = r'([^\s=]++)=("[^"\\]*+(?:\\.[^"\\]*+)*+"|\S*+)'
QUOTED_VALUE = r'\A"[^"\\]*+(?:\\.[^"\\]*+)*+"\z'
# Level names from least to most severe.
LEVELS = ("debug", "info", "warn", "error")


def strip_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def access_fields(line: Column) -> list[Column]:
    """ts, level, method, url, status, duration_ms and ok for one access line.

    One regular expression checks the whole line; the fields then come from a
    split on single spaces, which is exact once the line matches.
    """
    clean = strip_trailing_cr(line)
    ok = F.coalesce(clean.rlike(ACCESS_LINE), F.lit(False))
    parts = F.split(clean, " ")

    def part(i: int, prefix: str) -> Column:
        return F.when(ok, F.substr(parts[i], F.lit(len(prefix) + 1)))

    ts_text = F.when(ok, parts[0])
    duration = part(5, "duration=")
    return [
        F.when(ts_text.rlike(ISO_WITH_OFFSET), ts_text.try_cast("timestamp")).alias("ts"),
        part(1, "level=").alias("level"),
        part(2, "method=").alias("method"),
        part(3, "url=").alias("url"),
        part(4, "status=").try_cast("int").alias("status"),
        F.regexp_replace(duration, r"ms\z", "").try_cast("bigint").alias("duration_ms"),
        ok.alias("ok"),
    ]


def logfmt_map(line: Column) -> Column:
    """logfmt text to ``map<string,string>``.

    Pairs are the left-to-right matches of ``LOGFMT_PAIR``; quoted values lose
    their quotes and backslash escapes; a repeated key keeps its last value;
    text outside pairs is ignored.
    """
    matches = F.regexp_extract_all(line, F.lit(LOGFMT_PAIR), 0)

    def entry(m: Column) -> Column:
        key = F.regexp_extract(m, r"^([^\s=]+)=", 1)
        raw = F.substr(m, F.length(key) + 2)
        inner = F.substring(raw, 2, F.length(raw) - 2)
        value = F.when(raw.rlike(QUOTED_VALUE), F.regexp_replace(inner, r"(?s)\\(.)", "$1")).otherwise(raw)
        return F.struct(key.alias("key"), value.alias("value"))

    entries = F.transform(matches, entry)
    last_of_key = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                           lambda x: x["key"] == e["key"]))
    return F.map_from_entries(last_of_key)


def level_rank(level: Column) -> Column:
    """1 for debug up to 4 for error; 0 for null or unknown levels."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in LEVELS]), level), F.lit(0))
