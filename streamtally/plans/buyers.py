"""Jobs about who buys: products with common buyers, returning customers and active buyers per span of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import seconds_between, utc_date
from streamtally.operators import orders as ops
from streamtally.session import new_work_dir, saved
from streamtally.sources.tables import read_table

COMPANIONS = 5
BASKET_BLOCK = 500      # products of one customer that a task pairs with the customer's others
SKETCH_BITS = 14        # 2^14 registers: a standard error below 1 %
SPANS = (1, 7, 30)


def _typed(spark: SparkSession, base: str, keep: Sequence[str] = ()) -> DataFrame:
    return ops.typed_orders(read_table(spark, base, "order_messages"), keep=keep)


def bought_together(baskets: DataFrame, top: int = COMPANIONS, block: int = BASKET_BLOCK) -> DataFrame:
    """For each product the ``top`` others with the most common buyers, from rows ``(customer, product)``.

    Each pair of products is formed once per customer and counted before the shuffle. The products of a
    customer with more than ``block`` of them are dealt to several tasks.
    """
    baskets = saved(baskets.select("customer", "product").distinct(), "baskets")
    large = (baskets.groupBy("customer").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
             .select("customer", F.ceil(F.col("_n") / block).cast("int").alias("_parts")))
    dealt = baskets.join(large, "customer", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    first = dealt.select("customer", F.col("product").alias("a"), F.pmod(F.xxhash64("product"), "_parts").cast("int").alias("_part"))
    second = dealt.select("customer", F.col("product").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = first.join(second, ["customer", "_part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("buyers_both"))
    both_ways = F.inline(F.array(*[F.struct(F.col(one).alias("product_id"), F.col(other).alias("companion_id")) for one, other in ("ab", "ba")]))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("buyers_both").desc(), "companion_id"))
    best = pairs.select("buyers_both", both_ways).withColumn("rank", rank).where(F.col("rank") <= top)
    buyers = baskets.groupBy(F.col("product").alias("product_id")).agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "product_id").select("product_id", "rank", "companion_id", "buyers", "buyers_both",
                                                  (F.col("buyers_both") / F.col("buyers")).alias("share"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For each product, the five other products that most of its buyers also bought."""
    baskets = _typed(spark, base).select(ops.customer_key().alias("customer"), ops.customer_key("product_id").alias("product"))
    return bought_together(baskets.where("customer is not null and product is not null"))


def _history(moment: dt.datetime, horizon: dt.timedelta) -> list[Column]:
    """What is known of a customer at ``moment``, as one struct of features, and whether an order follows within ``horizon``.

    The features look back over fixed spans, so customers of different moments compare.
    """
    created = F.col("created_at")
    before = created < F.lit(moment)
    within = [F.log1p(F.count_if(before & (created >= F.lit(moment - dt.timedelta(days=days))))) for days in (7, 30)]
    quiet = F.log1p(seconds_between(F.lit(moment), F.max(F.when(before, created))) / 86400)
    return [F.struct(within[0].alias("week"), within[1].alias("month"), quiet.alias("quiet")),
            F.count_if((created >= F.lit(moment)) & (created < F.lit(moment + horizon))) > 0]


def return_chances(orders: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """How likely each customer is to order again within ``horizon`` after ``cutoff``, learned from before it.

    ``orders`` has ``key`` and ``created_at``. The model learns from the same customers one ``horizon`` earlier:
    what was known of them then, and whether they came back before the cutoff. Where all or none did,
    every customer gets their share, moved slightly towards one half.
    """
    known, returned = _history(cutoff, horizon)
    earlier, came_back = _history(cutoff - horizon, horizon)
    created = F.when(F.col("created_at") < F.lit(cutoff), F.col("created_at"))
    customers = saved(orders.groupBy("key").agg(F.count(created).alias("orders"), F.max(created).alias("last_order"), returned.alias("returned"),
                                                known.alias("known"), earlier.alias("earlier"), came_back.cast("double").alias("label"))
                      .where("orders > 0"), "histories")
    inputs = VectorAssembler(inputCols=["week", "month", "quiet"], outputCol="features")
    seen = customers.where("earlier.quiet is not null").select("label", "earlier.*")
    n, back = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < back < n:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(inputs.transform(seen))
        scored = model.transform(inputs.transform(customers.select("*", "known.*")))
        customers = scored.withColumn("chance", vector_to_array("probability")[1])
    else:
        customers = customers.withColumn("chance", F.lit((back + 1) / (n + 2)))
    return customers.select(F.col("key").alias("customer_id"), "orders", "last_order", "returned", "chance")


def customer_return_model(spark: SparkSession, base: str) -> DataFrame:
    """The chance of each customer to order again within 30 days of March 2026, and whether they did."""
    orders = ops.sequenced_orders(_typed(spark, base)).select("key", "created_at")
    return return_chances(orders, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))


def buyers_per_day(orders: DataFrame) -> DataFrame:
    """``(day, buyers)``: a mergeable summary of each day's customers, from rows with ``key`` and ``created_at``."""
    return orders.groupBy(utc_date("created_at").alias("day")).agg(F.hll_sketch_agg("key", F.lit(SKETCH_BITS)).alias("buyers"))


def add_buyers(spark: SparkSession, store: str, orders: DataFrame) -> None:
    """Add ``orders`` to the stored summaries; only the days that they touch are rewritten.

    Orders that were added before change nothing, so a failed run can be repeated.
    """
    fresh = buyers_per_day(orders)
    try:
        fresh = fresh.unionByName(read_buyers(spark, store).join(fresh.select("day"), "day", "left_semi"))
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
    merged = saved(fresh.groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers")), "buyers")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def read_buyers(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("buyers binary, day date").parquet(store)


def buyers_within(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Estimated number of different buyers on each day with orders and the ``span_days - 1`` days before it."""
    reach = summaries.select("buyers", "day", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    counted = reach.select("buyers", "span_days", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day"))
    return (counted.join(summaries.select("day"), "day", "left_semi").groupBy("day", "span_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers")))


def active_buyers(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Different customers that bought within the last day, week and month, for every day.

    The daily summaries are kept in ``store`` and answer any other span too.
    """
    store = store or new_work_dir(spark, "active_buyers")
    orders = _typed(spark, base).select(ops.customer_key().alias("key"), "created_at").where("key is not null and created_at is not null")
    add_buyers(spark, store, orders)
    return buyers_within(read_buyers(spark, store))
