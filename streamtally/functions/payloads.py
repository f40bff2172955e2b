"""Order payloads: the wire schema, JSON decoding and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of the JSON messages and of the export file.
WIRE_FIELDS = ("order_id", "created_at", "discount", "product_id", "quantity",
               "subtotal", "tax", "total", "customer_id")
# Column order of a typed order.
TYPED_FIELDS = ("order_id", "created_at", "product_id", "quantity", "subtotal",
                "discount", "total", "tax", "customer_id")
CORRUPT_FIELD = "_corrupt_record"

WIRE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])
_PARSE_SCHEMA = T.StructType(WIRE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])

TYPED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("tax", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
])

# Timestamps in encoded messages: ISO-8601 in UTC with microseconds.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def payload_text(value: Column) -> Column:
    """Binary message value as text (null stays null)."""
    return value.cast("string")


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = r"[\[{](?:[^\"\[\]{}]++|%s%s)*+[\]}]"
_OBJECT = _NESTED % (_STRING, "")
for _ in range(4):  # objects and arrays up to five levels deep
    _OBJECT = _NESTED % (_STRING, "|" + _OBJECT)

# From the last match on, whole strings and other text up to the colon before a wanted value.
_UP_TO_VALUE = r'\G((?:[^":]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|:(?!\s*+%s))*+:\s*+)'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=[\s,}])"


def plain_values(text: Column) -> Column:
    """JSON text whose numbers are quoted, so that they keep their digits as written
    (``12345678.0`` would else come back as ``1.2345678E7``), and whose bare NaN tokens are null."""
    missing = F.regexp_replace(text, _UP_TO_VALUE % "NaN" + "NaN", "$1null")
    text = F.when(text.contains("NaN"), missing).otherwise(text)
    # Stops at anything that starts like a number: if it isn't one, the text is no JSON anyway.
    return F.regexp_replace(text, _UP_TO_VALUE % r"-?\d" + f"({_NUMBER})", '$1"$2"')


def parse_order(text: Column) -> Column:
    """JSON text from ``plain_values`` to a struct of the nine wire fields as text, plus the raw
    text of unparsable input under ``_corrupt_record``. Missing keys become null, extra keys are
    ignored; this never raises."""
    return F.from_json(text, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                             "columnNameOfCorruptRecord": CORRUPT_FIELD})


def as_written(text: Column, field: str) -> Column:
    """The parsed ``field`` of the JSON object ``text``, where an object or array is its text as written, not as
    the parser writes it (``1.50`` as ``1.5``, say). Values more than five levels deep stay as parsed."""
    value = F.regexp_extract(text, rf'\A\s*\{{(?:[^"\[\]{{}}]++|{_STRING}|{_OBJECT})*?"{field}"\s*:\s*({_OBJECT})', 1)
    nested = F.col(field).startswith("{") | F.col(field).startswith("[")
    return F.when(nested, F.coalesce(F.nullif(value, F.lit("")), F.col(field))).otherwise(F.col(field))


def parse_order_columns(text: Column) -> Column:
    """``parse_order`` as a generator of one row with the wire fields as columns.

    The generator is a boundary for filter pushdown: filters on derived columns
    (an inferred ``key IS NOT NULL`` of a join, say) stay above it instead of
    being rewritten into the JSON expression, so each payload is parsed once.
    """
    return F.inline(F.array(parse_order(text)))


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding one JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(r"\A[ \t\r\n]*\{") & alone, F.lit(False))


def encode_record(cols: list[Column | str], timestamp_format: str = ISO_MICROS_FORMAT) -> Column:
    """One JSON object per row with every given column, nulls written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                       "timestampFormat": timestamp_format,
                                       "timeZone": "UTC"})
