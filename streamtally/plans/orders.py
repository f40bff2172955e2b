"""Jobs over the order topic, the customer file and the product catalogue.

Revenue jobs share one rule set: orders are typed from their JSON payload, an
order's customer key is the integer part of its customer_id text, and each
order joins every customer row with that id. Sums skip null and NaN totals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.casts import finite_or_null
from streamtally.functions.forms import clean_text
from streamtally.functions.payloads import ISO_MICROS_FORMAT, TYPED_FIELDS, WIRE_FIELDS
from streamtally.functions.timeparts import seconds_between, utc_date, utc_hour, utc_month
from streamtally.operators import orders as ops
from streamtally.operators.sequences import previous_in_order, prior_running_max
from streamtally.session import saved, work_root
from streamtally.sources.tables import read_table

# Acquisition sources given a column of their own in the monthly pivot.
PIVOT_SOURCES = ("Organic", "Search", "Affiliate", "Social", "Newsletter", "Partner")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_messages")


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_dim")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_catalog")


def _typed(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return ops.typed_orders(_records(spark, base), keep=keep)


def typed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order record decoded into the nine typed order columns."""
    return _typed(spark, base)


def revenue_by_source_state(spark: SparkSession, base: str) -> DataFrame:
    """All-time revenue per customer acquisition source and state."""
    return ops.sales_totals(_typed(spark, base), _customers(spark, base), ("source", "state"))


def revenue_by_clean_state(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per source and state with state trimmed and upper-cased and source
    trimmed, so that ' ca' and 'CA' count together."""
    customers = _customers(spark, base).select(
        "customer_id",
        F.nullif(clean_text(F.col("source")), F.lit("")).alias("source"),
        F.nullif(F.upper(clean_text(F.col("state"))), F.lit("")).alias("state"))
    return ops.sales_totals(_typed(spark, base), customers, ("source", "state"))


def daily_revenue_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and joined orders per UTC day of creation and acquisition source."""
    orders = _typed(spark, base).where(F.col("created_at").isNotNull())
    out = ops.revenue_by(orders, _customers(spark, base), ("source",),
                         order_groups=[utc_date("created_at").alias("day")])
    return out.select("day", "source", "orders", "revenue")


def hourly_revenue_windows(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per source, state and UTC hour of creation, late orders included."""
    orders = _typed(spark, base).where(F.col("created_at").isNotNull())
    out = ops.revenue_by(orders, _customers(spark, base), ("source", "state"),
                         order_groups=[utc_hour("created_at").alias("window_start")])
    return out.select("window_start", "source", "state", "orders",
                      F.col("revenue").alias("total_sum_amount"))


def monthly_revenue_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with one column per acquisition source and an overall column.

    One conditional aggregate per source column instead of a pivot: a single
    pass, no list of distinct values to collect first.
    """
    orders = _typed(spark, base).where(F.col("created_at").isNotNull())
    per_month = ops.revenue_by(orders, _customers(spark, base), ("source",),
                               order_groups=[utc_month("created_at").alias("month")])
    cols = [F.sum(F.when(F.col("source") == F.lit(s), F.col("revenue"))).alias(s) for s in PIVOT_SOURCES]
    return per_month.groupBy("month").agg(*cols, F.sum("revenue").alias("all_sources"))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per (source, state), subtotals per source and a grand total; ``level``
    tells a subtotal's null from a data null."""
    per_pair = ops.revenue_by(_typed(spark, base), _customers(spark, base), ("source", "state"))
    rolled = (per_pair.rollup("source", "state")
              .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                   F.grouping_id().alias("_gid")))
    level = (F.lit(2) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "source", "state", "orders", "revenue")


def top_customers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten customer keys with the highest revenue (customer rows not needed)."""
    per_key = ops.revenue_per_key(_typed(spark, base)).where(F.col("revenue").isNotNull())
    top = per_key.orderBy(F.col("revenue").desc(), F.col("key").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("key").asc()))
    return top.select(rank.cast("int").alias("rank"), F.col("key").alias("customer_id"), "orders", "revenue")


def orders_without_customer(spark: SparkSession, base: str) -> DataFrame:
    """Orders the revenue join drops, per reason: null id, unreadable id, unknown key."""
    orders = _typed(spark, base).select(
        "customer_id", ops.customer_key().alias("key"), finite_or_null(F.col("total")).alias("amount"))
    unjoinable = (orders.where(F.col("key").isNull())
                  .select(F.when(F.col("customer_id").isNull(), F.lit("null"))
                          .otherwise(F.lit("unreadable")).alias("reason"), "amount")
                  .groupBy("reason").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total")))
    per_key = (orders.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total")))
    known = _customers(spark, base).select(F.col("customer_id").alias("key")).distinct()
    unknown = (per_key.join(known, "key", "left_anti")
               .groupBy(F.lit("unknown").alias("reason"))
               .agg(F.sum("orders").alias("orders"), F.sum("total").alias("total")))
    return unjoinable.unionByName(unknown)


def _with_product_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("product_key", ops.customer_key("product_id"))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units and revenue per product category; unmatched orders under null."""
    per_product = (_with_product_key(_typed(spark, base))
                   .groupBy("product_key")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                        F.sum(finite_or_null(F.col("total"))).alias("revenue")))
    catalog = _products(spark, base).select(F.col("product_id").alias("product_key"), "category")
    return (per_product.join(catalog, "product_key", "left")
            .groupBy("category")
            .agg(F.sum("orders").alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue")))


def top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    """The twenty product keys ordered in the largest quantity, with catalogue titles."""
    per_product = (_with_product_key(_typed(spark, base))
                   .where(F.col("product_key").isNotNull() & F.col("quantity").isNotNull())
                   .groupBy("product_key").agg(F.sum("quantity").cast("bigint").alias("units")))
    order = [F.col("units").desc(), F.col("product_key").asc()]
    top = per_product.orderBy(*order).limit(20)
    catalog = _products(spark, base).select(F.col("product_id").alias("product_key"), "title")
    return (top.join(catalog, "product_key", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    F.col("product_key").alias("product_id"), "title", "units"))


def first_order_preview(spark: SparkSession, base: str) -> DataFrame:
    """The typed order with the earliest creation time, as a sanity check."""
    typed = _typed(spark, base, keep=("timestamp", "partition", "offset"))
    return (typed.where(F.col("created_at").isNotNull())
            .orderBy("created_at", "timestamp", "partition", "offset").limit(1)
            .select(*TYPED_FIELDS))


def malformed_order_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records whose payload is not a usable JSON object, with raw text and reason."""
    return ops.quarantine(_records(spark, base))


def order_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One record per distinct payload: the first copy, typed, with its copy count."""
    firsts = ops.first_copies(_records(spark, base))
    typed = ops.typed_orders(firsts, keep=("partition", "offset", "copies"))
    return typed.select("partition", "offset", "order_id", "created_at", "total", "customer_id", "copies")


def _keyed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders of known shape for per-customer sequences: a customer key,
    a creation time and an order id are all present."""
    return ops.sequenced_orders(_typed(spark, base, keep=("partition", "offset")))


def customer_order_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Seconds since the same customer's previous order, for every keyed order."""
    orders = _keyed_orders(spark, base)
    scanned = previous_in_order(orders, ["key"], "created_at", ["order_id", "partition", "offset"])
    micros = F.unix_micros("created_at") - F.unix_micros("prev_ts")
    gap = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return scanned.select(F.col("key").alias("customer_id"), "order_id", "created_at", "seq",
                          gap.alias("gap_seconds"))


def customer_order_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Buying sessions per customer: orders at most ``gap_minutes`` apart belong together.

    Orders of one customer within the same span of ``gap_minutes`` always share a session, so they are summed per
    span first, map-side. Only these sums are put in order: a customer has at most one per span, however many
    orders they place.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("created_at")
    spans = (_keyed_orders(spark, base)
             .groupBy("key", (micros - F.pmod(micros, F.lit(max(gap, 1)))).alias("_span"))
             .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
                  F.count(F.lit(1)).alias("orders"), F.sum(finite_or_null(F.col("total"))).alias("revenue")))
    in_order = Window.partitionBy("key").orderBy("_first")
    before = F.lag("_last").over(in_order)
    starts = spans.withColumn("_start", (before.isNull() | (F.unix_micros("_first") - F.unix_micros(before) > gap)).cast("int"))
    sessions = (starts.withColumn("_session", F.sum("_start").over(in_order))
                .groupBy("key", "_session")
                .agg(F.min("_first").alias("session_start"), F.max("_last").alias("_last"),
                     F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    return sessions.select(F.col("key").alias("customer_id"), "session_start",
                           (F.col("_last") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
                           "orders", "revenue")


def monthly_customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first-order month still ordering 0, 1, 2... months later."""
    active = (_keyed_orders(spark, base)
              .select("key", utc_month("created_at").alias("month")).distinct())
    first = active.groupBy("key").agg(F.min("month").alias("cohort_month"))
    cohort_size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = (F.year("month") * 12 + F.month("month")
                    - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    counts = (active.join(first, "key")
              .groupBy("cohort_month", months_after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("customers")))
    return counts.join(cohort_size, "cohort_month").select("cohort_month", "months_after", "customers",
                                                           "cohort_size")


def approx_buyers_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buying customers per state (HyperLogLog++, 1% error)."""
    buyers = _typed(spark, base).select(ops.customer_key().alias("key")).where(F.col("key").isNotNull()).distinct()
    dim = _customers(spark, base).select(F.col("customer_id").alias("key"), "state").distinct()
    return (buyers.join(dim, "key")
            .groupBy("state").agg(F.approx_count_distinct("key", 0.01).alias("buyers")))


def order_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per source.

    Each order joins its customer rows, with hot customers dealt to several
    tasks; the percentile sketch is merged map-side.
    """
    orders = (_typed(spark, base)
              .select(ops.customer_key().alias("key"), F.col("total"))
              .where(F.col("key").isNotNull() & F.col("total").isNotNull() & ~F.isnan("total")))
    joined = ops.join_orders(orders, _customers(spark, base), ["source"])
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], 10000)
    return (joined.groupBy("source").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("source", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def order_event_lag(spark: SparkSession, base: str) -> DataFrame:
    """Broker arrival minus creation time per UTC hour of arrival, to size a watermark."""
    typed = _typed(spark, base, keep=("timestamp",)).where(F.col("created_at").isNotNull())
    lag = seconds_between("timestamp", "created_at")
    return (typed.groupBy(utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.min(lag).alias("min_lag_s"),
                 F.max(lag).alias("max_lag_s"), F.count_if(lag > 3600).alias("late_over_1h")))


def topic_partition_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Offset range, record count and missing offsets per topic partition."""
    records = _records(spark, base)
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_ts0"),
                       F.max("timestamp").alias("_ts1")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.sum("_n").alias("records"), F.count(F.lit(1)).alias("_distinct"),
                 F.min("_ts0").alias("first_ts"), F.max("_ts1").alias("last_ts"))
            .select("topic", "partition", "first_offset", "last_offset", "records",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
                    "first_ts", "last_ts"))


def late_order_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Orders a 1-hour watermark would call late: created more than an hour before
    the largest creation time of all records earlier in broker order."""
    typed = _typed(spark, base, keep=("timestamp", "partition", "offset"))
    scanned = prior_running_max(typed, "timestamp", "created_at", ["partition", "offset"])
    behind = seconds_between("prior_max", "created_at")
    return (scanned.where(F.col("created_at").isNotNull() & (behind > 3600))
            .select("partition", "offset", "order_id", "created_at", behind.alias("behind_s")))


def order_json_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Records whose typed row changes when encoded to JSON and decoded again
    (expected: none), with the first differing column.

    The typed row and its round trip stay in one row, so no join is needed.
    """
    typed = _typed(spark, base, keep=("partition", "offset"))
    kept = [F.col(c).alias(f"a_{c}") for c in TYPED_FIELDS]
    encoded = typed.select("partition", "offset", *kept, F.encode(
        F.to_json(F.struct(*[F.col(c) for c in WIRE_FIELDS]),
                  {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS_FORMAT, "timeZone": "UTC"}),
        "UTF-8").alias("value"))
    decoded = ops.typed_orders(encoded, keep=("partition", "offset", *[f"a_{c}" for c in TYPED_FIELDS]))
    first_diff = F.lit(None).cast("string")
    for c in reversed(TYPED_FIELDS):
        first_diff = F.when(~F.col(f"a_{c}").eqNullSafe(F.col(c)), F.lit(c)).otherwise(first_diff)
    return (decoded.select("partition", "offset", first_diff.alias("column"))
            .where(F.col("column").isNotNull()))


def customer_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per joined customer, clustered into
    four segments with k-means on standardised features.

    recency_days counts from the customer's last order to the last order in the
    data; segment 0 is the segment with the highest mean monetary value.
    """
    orders = _typed(spark, base).where(F.col("created_at").isNotNull())
    per_key = (ops.keyed_amounts(orders, extra=[F.col("created_at")])
               .groupBy("key").agg(F.max("created_at").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
                                   F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary")))
    known = _customers(spark, base).select(F.col("customer_id").alias("key")).distinct()
    per_key = per_key.join(known, "key", "left_semi")
    end = per_key.agg(F.max("last_order")).scalar()
    feats = per_key.select(F.col("key").alias("customer_id"), "frequency", "monetary",
                           (seconds_between(end, "last_order") / 86400.0).alias("recency_days"))
    # One row per customer, read by every k-means iteration: materialise it once
    # in the checkpoint folder instead of re-deriving it from the order topic.
    work_root(spark)
    feats = feats.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=4, seed=7, featuresCol="_features", predictionCol="_cluster", maxIter=30),
    ])
    scored = pipeline.fit(feats).transform(feats)
    order = (scored.groupBy("_cluster").agg(F.avg("monetary").alias("_m"))
             .select("_cluster", (F.row_number().over(Window.orderBy(F.col("_m").desc())) - 1)
                     .cast("int").alias("segment")))
    return (scored.join(order, "_cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", "segment"))


def daily_revenue_forecast(spark: SparkSession, base: str, horizon_days: int = 7) -> DataFrame:
    """Next week's daily revenue per acquisition source.

    Model per source, fitted with SQL aggregates over the daily series: a linear
    trend (``regr_slope``/``regr_intercept`` on the day number) plus the mean
    residual of the weekday. Days without orders count as zero revenue.

    The daily series is read many times, so it's saved instead of being summed from the order topic each time.
    """
    daily = saved(daily_revenue_by_source(spark, base).select(
        "source", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")), "daily_revenue")
    bounds = daily.groupBy("source").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    last_day = daily.agg(F.max("day")).scalar()
    calendar = (bounds.select("source", F.explode(F.sequence("d0", F.lit(last_day))).alias("day")))
    series = (calendar.join(daily, ["source", "day"], "left")
              .select("source", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.unix_date("day").alias("t"), F.dayofweek("day").alias("dow")))
    fit = series.groupBy("source").agg(F.regr_slope("revenue", "t").alias("slope"),
                                       F.regr_intercept("revenue", "t").alias("intercept"),
                                       F.avg("revenue").alias("mean"))
    resid = (series.join(fit, "source")
             .withColumn("trend", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean")))
             .groupBy("source", "dow").agg(F.avg(F.col("revenue") - F.col("trend")).alias("seasonal")))
    future = fit.select("source", "slope", "intercept", "mean",
                        F.explode(F.sequence(F.date_add(F.lit(last_day), 1),
                                             F.date_add(F.lit(last_day), horizon_days))).alias("day"))
    future = future.withColumn("t", F.unix_date("day")).withColumn("dow", F.dayofweek("day"))
    return (future.join(resid, ["source", "dow"], "left")
            .select("source", "day",
                    F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean")).alias("trend"),
                    F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"))
            .withColumn("forecast", F.greatest(F.lit(0.0), F.col("trend") + F.col("seasonal"))))


def order_archive_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Records that replaced an order's archived record with another total, with both totals.

    Null equals null and NaN equals NaN, and null differs from NaN.
    """
    typed = _typed(spark, base, keep=("partition", "offset", "timestamp")).where(F.col("order_id").isNotNull())
    scanned = previous_in_order(typed.select("order_id", "partition", "offset", "timestamp", "total"), ["order_id"], "timestamp",
                                ["partition", "offset"], value="total", bucket_seconds=30 * 86400, prev_name="old_total")
    return (scanned.where((F.col("seq") > 1) & ~F.col("total").eqNullSafe(F.col("old_total")))
            .select("order_id", "partition", "offset", F.col("timestamp").alias("replaced_at"), "old_total", F.col("total").alias("new_total")))
