"""Jobs that check the order feed and the revenue that consumers report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.casts import finite_or_null
from streamtally.functions.payloads import WIRE_FIELDS
from streamtally.functions.timeparts import utc_date
from streamtally.operators import orders as ops
from streamtally.sources.tables import read_table

TOLERANCE = 0.01  # logged and recomputed totals may differ by this much


def order_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Missing and unreadable values per UTC day of arrival and order field, over all usable messages.

    A value is missing if its key is absent, null or a bare NaN, and unreadable if it is anything else that
    typing turns into null. Ids are text, so they are always readable.
    """
    decoded = ops.decode_payload(read_table(spark, base, "order_messages"), keep=("timestamp",)).where("_is_object")
    cells = F.struct(*WIRE_FIELDS)
    typed = F.struct(*ops.type_wire_fields(cells))
    rows = decoded.select(utc_date("timestamp").alias("day"), cells.alias("cells"), typed.alias("typed"))
    counts = [c for f in WIRE_FIELDS for c in (
        F.count_if(F.col(f"cells.{f}").isNull()).alias(f"missing_{f}"),
        F.count_if(F.col(f"cells.{f}").isNotNull() & F.col(f"typed.{f}").isNull()).alias(f"unreadable_{f}"))]
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("records"), *counts)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"missing_{f}").alias("missing"), F.col(f"unreadable_{f}").alias("unreadable"))
                       for f in WIRE_FIELDS])
    return per_day.select("day", "records", F.inline(fields)).select("day", "field", "records", "missing", "unreadable")


def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per source and state with every order and customer counted once, beside the reported figure.

    The report counts republished orders again and repeats an order for each row of its customer. Here only an
    order's latest record counts, for the one source and state that its customer's rows agree on.
    """
    typed = ops.typed_orders(read_table(spark, base, "order_messages"), keep=("timestamp", "partition", "offset"))
    customers = read_table(spark, base, "customer_dim")
    reported = ops.sales_totals(typed, customers).select("source", "state", F.lit(0).cast("bigint").alias("orders"),
                                                         F.col("total_sum_amount").alias("reported"), F.lit(None).cast("double").alias("restated"))
    per_key = ops.revenue_per_key(ops.latest_orders(typed))
    once = ops.join_customers(per_key, ops.one_row_per_customer(customers).withColumnRenamed("key", "customer_id"), ("source", "state"))
    restated = once.select("source", "state", "orders", F.lit(None).cast("double").alias("reported"), F.col("revenue").alias("restated"))
    # Grouping keeps null as a value of its own, as an outer join on equal keys would not.
    return (reported.unionByName(restated).groupBy("source", "state")
            .agg(F.sum("orders").alias("orders"), F.max("reported").alias("reported"), F.sum("restated").alias("restated")))


def changelog_faults(orders: DataFrame, logged: DataFrame, customers: DataFrame) -> DataFrame:
    """Entries of a totals changelog that disagree with the archived orders, and totals that were never logged.

    Orders are summed per batch first. Each entry then meets the sum of all batches up to its own, in one
    ordered pass over the batches of its run, source and state.
    """
    pair = ("run_id", "source", "state")
    per_key = orders.select("run_id", "batch_id", ops.customer_key().alias("key"), finite_or_null(F.col("total")).alias("amount")).where(
        F.col("key").isNotNull()).groupBy("run_id", "batch_id", "key").agg(F.sum("amount").alias("amount"))
    added = (ops.join_customers(per_key, customers, ("source", "state")).groupBy(*pair, "batch_id").agg(F.sum("amount").alias("amount"))
             .select(*pair, "batch_id", F.lit(None).cast("bigint").alias("entry_id"), F.lit(None).cast("double").alias("logged"), "amount"))
    entries = logged.select(*pair, "batch_id", "entry_id", F.col("total_sum_amount").alias("logged"), F.lit(None).cast("double").alias("amount"))
    by_batch = Window.partitionBy(*pair).orderBy("batch_id")
    seen = added.unionByName(entries).select("*", F.sum("amount").over(by_batch.rangeBetween(Window.unboundedPreceding, 0)).alias("recomputed"),
                                             F.count("entry_id").over(by_batch.rangeBetween(0, 0)).alias("entries"))
    disagrees = (F.isnull("logged") != F.isnull("recomputed")) | F.isnan("logged") | (F.abs(F.col("logged") - F.col("recomputed")) > TOLERANCE)
    fault = F.when(F.col("entry_id").isNull(), F.col("entries") == 0).otherwise(F.coalesce(disagrees, F.lit(False)))
    return seen.where(fault).select("run_id", "batch_id", "source", "state", "entry_id", "logged", "recomputed")


def revenue_changelog_replay_check(spark: SparkSession, base: str) -> DataFrame:
    """Batches of earlier consumer runs whose logged totals disagree with their archived orders."""
    return changelog_faults(read_table(spark, base, "archived_orders"), read_table(spark, base, "archived_totals"), read_table(spark, base, "customer_dim"))
