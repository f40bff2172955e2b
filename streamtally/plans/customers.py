"""Jobs over the customer file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.forms import clean_text
from streamtally.operators.components import group_components
from streamtally.sources.tables import read_table


def customer_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids on more than one row, and whether the copies disagree."""
    customers = read_table(spark, base, "customer_dim")
    distinct_rows = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("customer_id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select("customer_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")))


def customer_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids connected through shared (trimmed, lower-cased) email addresses."""
    customers = read_table(spark, base, "customer_dim")
    email = F.lower(clean_text(F.col("email")))
    nodes = customers.select(F.col("customer_id").alias("node"))
    memberships = (customers.select(F.col("customer_id").alias("node"), email.alias("group"))
                   .where(F.col("group").isNotNull() & (F.col("group") != "")))
    comps = group_components(nodes, memberships)
    return comps.select(F.col("node").alias("customer_id"), "component_id", "size")
