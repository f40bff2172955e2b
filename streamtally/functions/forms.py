"""URL-encoded request forms, link URLs and link ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-digit hex escape.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
# A URL scheme: a letter, then letters, digits, '+', '-' or '.', then ':'.
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# ASCII control characters.
CONTROL = r"[\x00-\x1f\x7f]"


def form_fields(form: Column) -> Column:
    """'&'-separated ``name=value`` fields as ``array<struct<name,value>>``, with
    '+' as space and %XX escapes decoded as UTF-8 (null where decoding fails)."""
    def field(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, F.substring(p, 1, eq - 1)).otherwise(p)
        value = F.when(eq > 0, F.substr(p, eq + 1)).otherwise(F.lit(""))
        return F.struct(F.try_url_decode(name).alias("name"), F.try_url_decode(value).alias("value"))
    return F.transform(F.split(form, "&"), field)


def has_field(fields: Column, name: str) -> Column:
    return F.exists(fields, lambda f: f["name"] == F.lit(name))


def form_value(fields: Column, name: str) -> Column:
    """Value of the first field called ``name``; empty text when there is none."""
    first = F.try_element_at(F.filter(fields, lambda f: f["name"] == F.lit(name)), F.lit(1))
    return F.when(has_field(fields, name), first["value"]).otherwise(F.lit(""))


def clean_text(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim strips only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_url(url: Column) -> Column:
    """Force the scheme to http unless it is https (in any case); a URL without a
    scheme gets 'http:' and, unless it starts with '//', '//'."""
    scheme = F.regexp_extract(url, SCHEME, 0)
    rest = F.substr(url, F.length(scheme) + 1)
    forced = F.when(F.lower(scheme) == "https:", F.lit("https:")).otherwise(F.lit("http:"))
    no_scheme = F.concat(F.lit("http:"), F.when(url.startswith("//"), F.lit("")).otherwise(F.lit("//")), url)
    return F.when(F.length(scheme) > 0, F.concat(forced, rest)).otherwise(no_scheme)


def link_id(url_norm: Column) -> Column:
    """First two bytes of the SHA-1 of the URL, big-endian: 0 to 65535."""
    return F.conv(F.substring(F.sha1(url_norm), 1, 4), 16, 10).cast("bigint")


def points_label(points: Column) -> Column:
    """'1 point', otherwise '<n> points' (including '0 points')."""
    return F.when(points == 1, F.lit("1 point")).otherwise(F.concat(points.cast("string"), F.lit(" points")))
