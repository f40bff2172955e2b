"""Ordered scans that split hot keys.

A window partitioned only by a key puts every row of that key in one task, so
a key with a third of all rows would stall a stage; a window over a global
order puts every row in one task. These scans also partition by a time bucket
of the ordering timestamp: each (key, bucket) is scanned on its own, and what a
bucket needs from earlier buckets comes from a small per-bucket summary (one
row per non-empty key and bucket, bounded by the time span over the bucket
width, not by the row count). Results equal a scan over the whole key.
Keys are compared null-safely: a null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import floor_to_seconds


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with null-safe equality, keeping the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def previous_in_order(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str | Column] = (),
                      value: str | None = None, bucket_seconds: int = 3600, prev_name: str = "prev_ts",
                      seq_name: str = "seq") -> DataFrame:
    """Add the previous row's ``value`` (default ``ts``) within ``keys`` -- null for
    the first row -- and the row's 1-based position, ordering rows by ``ts`` and
    then ``tiebreak``. ``ts`` must be non-null. Rows are never dropped or merged.
    """
    keys = list(keys)
    value = value or ts
    order = [F.col(ts), *[F.col(c) if isinstance(c, str) else c for c in tiebreak]]
    bucketed = df.withColumn("_bucket", floor_to_seconds(ts, bucket_seconds))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    scanned = (bucketed
               .withColumn("_rn", F.row_number().over(in_bucket))
               .withColumn("_prev", F.lag(value).over(in_bucket)))
    # Summarised from the scan itself, which is already partitioned by (keys,
    # bucket): no second shuffle of the input, and the last row is the highest _rn.
    per_bucket = (scanned.groupBy(*keys, "_bucket")
                  .agg(F.max_by(value, "_rn").alias("_last"), F.max("_rn").alias("_n")))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_bucket",
                                   F.lag("_last").over(across).alias("_prev_bucket_last"),
                                   F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    joined = _join_on_keys(scanned, per_bucket, [*keys, "_bucket"])
    return (joined
            .withColumn(prev_name, F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev")))
            .withColumn(seq_name, (F.col("_rows_before") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_rn", "_prev", "_prev_bucket_last", "_rows_before"))


def running_sum_in_order(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
                         value: str = "value", bucket_seconds: int = 86400, out: str = "running") -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one within
    ``keys``, in the order of ``ts`` then ``tiebreak`` (``ts`` non-null)."""
    keys = list(keys)
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    bucketed = df.withColumn("_bucket", floor_to_seconds(ts, bucket_seconds))
    upto = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = bucketed.withColumn("_in", F.sum(value).over(upto))
    per_bucket = scanned.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_carry"))
    joined = _join_on_keys(scanned, carry, [*keys, "_bucket"])
    return joined.withColumn(out, F.col("_carry") + F.col("_in")).drop("_bucket", "_in", "_carry")


def prior_running_max(df: DataFrame, order_ts: str, value: str, tiebreak: Sequence[str] = (),
                      bucket_seconds: int = 60, out: str = "prior_max") -> DataFrame:
    """Add the largest ``value`` over all rows strictly earlier in the global order
    (``order_ts``, then ``tiebreak``); nulls in ``value`` are ignored."""
    order = [F.col(order_ts), *[F.col(c) for c in tiebreak]]
    bucketed = df.withColumn("_bucket", floor_to_seconds(order_ts, bucket_seconds))
    in_bucket = (Window.partitionBy("_bucket").orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    scanned = bucketed.withColumn("_in_bucket", F.max(value).over(in_bucket))
    # Summarised from the scan, so the input is read and shuffled once.
    per_bucket = scanned.groupBy("_bucket").agg(F.max(F.greatest("_in_bucket", value)).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = scanned.join(carry, "_bucket", "inner")
    return (joined.withColumn(out, F.greatest("_carry", "_in_bucket"))
            .drop("_bucket", "_in_bucket", "_carry"))
