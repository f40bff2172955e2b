"""Jobs over the product catalogue and the orders export file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.casts import lenient_timestamp
from streamtally.functions.payloads import WIRE_FIELDS, encode_record
from streamtally.operators.orders import type_wire_fields
from streamtally.sources.tables import read_table


def product_catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """The product file with explicit types: EAN codes stay text (leading zeros
    kept) and offset timestamps become UTC instants."""
    products = read_table(spark, base, "product_catalog")
    return products.select("product_id", "category", lenient_timestamp(F.col("created_at")).alias("created_at"),
                           "ean", "price", "rating", "title", "vendor")


def product_price_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Price range and mean, and the mean rating of rated products, per category."""
    products = read_table(spark, base, "product_catalog")
    rated = F.col("rating") > 0.0
    return (products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg("price").alias("avg_price"),
                 F.count_if(rated).alias("rated"), F.avg(F.when(rated, F.col("rating"))).alias("avg_rating")))


def _export_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_export_rows")


def _is_header(cells) -> F.Column:
    cond = F.lit(True)
    for f in WIRE_FIELDS:
        cond = cond & F.coalesce(cells[f] == F.lit(f), F.lit(False))
    return cond


def order_export_load(spark: SparkSession, base: str) -> DataFrame:
    """The orders export typed like the stream: one row per line, repeats kept,
    stray header lines dropped, empty cells null, quantity trimmed."""
    lines = _export_lines(spark, base)
    cells = F.struct(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in WIRE_FIELDS])
    staged = lines.select("line_no", cells.alias("c"))
    return staged.where(~_is_header(F.col("c"))).select("line_no", *type_wire_fields(F.col("c")))


def order_replay_publish(spark: SparkSession, base: str, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The messages a replay of the export publishes: one keyless JSON object per
    line (stray header included), every cell a JSON string or null, in line order.
    ``publish(messages)`` sends them, as ``streamtally.sources.connectors.publish_kafka`` does with a topic."""
    lines = _export_lines(spark, base)
    value = encode_record([F.nullif(F.col(f), F.lit("")).alias(f) for f in WIRE_FIELDS])
    messages = lines.select("line_no", value.alias("value")).orderBy("line_no")
    if publish:
        publish(messages)
    return messages
