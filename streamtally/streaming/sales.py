"""A daily sales table that follows the order topic: late orders and corrections rewrite only the days they touch.

The stream keeps the latest record of each order and every day the order has stood on. A batch notes its orders
below each of those days, as present or as gone, and the days it touched are then summed up again from their notes.
Whatever order or split the records arrive in, a day's notes end in the same orders, so its rows are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.casts import finite_or_null
from streamtally.functions.timeparts import utc_date
from streamtally.operators import orders as ops
from streamtally.sources.tables import read_table
from streamtally.streaming.orders import ARCHIVE_ORDER
from streamtally.streaming.runner import RunDirs, new_run, start, table_stream

NOTES = "order_id string, customer_key long, product_key long, quantity int, total double, present boolean, day date, batch_id long"
SALES = "category string, source string, state string, orders long, units long, revenue double, day date"


def order_days(typed: DataFrame) -> DataFrame:
    """``(order_id, latest, days)``: each order's latest values, and all days that any of its records has put it on."""
    rows = typed.where("order_id is not null").select(
        "order_id", F.struct(*ARCHIVE_ORDER).alias("place"), F.struct(utc_date("created_at").alias("day")).alias("on"),
        ops.customer_key().alias("customer_key"), ops.customer_key("product_id").alias("product_key"), "quantity", finite_or_null(F.col("total")).alias("total"))
    values = F.struct("on", "customer_key", "product_key", "quantity", "total")
    return rows.groupBy("order_id").agg(F.max_by(values, "place").alias("latest"), F.collect_set("on").alias("days"))


def day_notes(orders: DataFrame) -> DataFrame:
    """One row for each order and day of ``order_days``; ``present`` on the day of the latest record only."""
    each = orders.select("order_id", "latest", F.explode("days").alias("on"))
    return each.select("order_id", "latest.customer_key", "latest.product_key", "latest.quantity", "latest.total",
                       F.col("on").eqNullSafe(F.col("latest.on")).alias("present"), "on.day")


def daily_sales(notes: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per day, category, source and state, from each order's last note on a day.

    Orders that left a day count as 0 without category, source and state, so that a day which all have left still
    has a row to replace its old ones. Orders are summed per customer and product before they meet those, so a
    frequent customer is a few rows in the joins.
    """
    last = F.max_by(F.struct("customer_key", "product_key", "quantity", "total", "present"), "batch_id").alias("last")
    now = notes.groupBy("day", "order_id").agg(last).select("day", "last.*")
    here = now.select("day", "present", *[F.when(F.col("present"), F.col(c)).alias(c) for c in ("customer_key", "product_key", "quantity", "total")])
    per_key = here.groupBy("day", "customer_key", "product_key").agg(F.count_if("present").alias("orders"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue"))
    categories = products.groupBy(F.col("product_id").alias("product_key")).agg(F.min("category").alias("category"))
    people = ops.one_row_per_customer(customers).withColumnRenamed("key", "customer_key")
    by = ("day", "category", "source", "state")
    return (per_key.join(categories, "product_key", "left").join(people, "customer_key", "left").groupBy("day", "category", "source", "state")
            .agg(*[F.sum(c).alias(c) for c in ("orders", "units", "revenue")]))


def _on_days(days: list) -> Column:
    """Whether a row's day is one of ``days``, which may hold None; partitions of other days aren't read."""
    known = F.col("day").isin([d for d in days if d is not None])
    return known | F.col("day").isNull() if None in days else known


def start_sales(typed: DataFrame, customers: DataFrame, products: DataFrame, run: RunDirs, trigger: dict | None = None):
    """Start to keep the table ``sales`` of ``run``, written by day. ``typed`` needs each record's broker position."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(rows: DataFrame, name: str, *by: str) -> None:
            (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(run.table(name)))
        write(day_notes(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), "notes", "batch_id", "day")
        notes = spark.read.schema(NOTES).parquet(run.table("notes"))
        # One value for each calendar day, however many orders there are.
        days = [r.day for r in notes.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if days:
            write(daily_sales(notes.where(_on_days(days)), customers, products), "sales", "day")
    return start(order_days(typed), run.checkpoint, output_mode="update", trigger=trigger, foreach_batch=refresh)


def read_sales(spark: SparkSession, run: RunDirs) -> DataFrame:
    """The sales table of ``run``, without its rows of 0 orders."""
    try:
        rows = spark.read.schema(SALES).parquet(run.table("sales"))
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        rows = spark.createDataFrame([], SALES)
    return rows.where("orders > 0").select("day", "category", "source", "state", "orders", "units", "revenue")


def daily_sales_refresh(spark: SparkSession, base: str, run: RunDirs | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily sales by category, source and state up to date with the order topic; returns the whole table.

    Called again with the same ``run``, it reads only records that have arrived since. Each order counts once, with
    its latest values. An unknown product or customer, or a source or state that a customer's rows disagree on, is null.
    """
    run = run or new_run(spark, "daily_sales_refresh")
    typed = ops.typed_orders(table_stream(spark, base, "order_messages", max_files_per_trigger), keep=ARCHIVE_ORDER)
    query = start_sales(typed, read_table(spark, base, "customer_dim"), read_table(spark, base, "product_catalog"), run)
    query.awaitTermination()
    return read_sales(spark, run)
