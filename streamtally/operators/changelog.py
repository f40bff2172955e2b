"""Reading the append-only revenue changelog.

Each micro-batch of the running-totals query appended the cumulative total of
every key it touched, so the table is a history of totals, not a result:
summing it overcounts. A restart with a new checkpoint starts batch ids again
from 0; a retried batch appears twice with a later processed_at.

Runs are found by scanning distinct (processed_at, batch_id) pairs in
processed_at order; the scan is bucketed by day, so no task holds the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.sequences import previous_in_order, running_sum_in_order

KEY = ("source", "state")


def with_runs(changelog: DataFrame) -> DataFrame:
    """Add ``run``, counting from 1 in processed_at order; a run starts where the
    batch id is lower than in the rows written just before."""
    writes = changelog.select("processed_at", "batch_id").distinct()
    scanned = previous_in_order(writes, [], "processed_at", ["batch_id"], value="batch_id",
                                bucket_seconds=86400, prev_name="_prev_batch")
    flagged = scanned.withColumn("_restart", (F.col("_prev_batch").isNotNull()
                                              & (F.col("batch_id") < F.col("_prev_batch"))).cast("int"))
    numbered = running_sum_in_order(flagged, [], "processed_at", ["batch_id"], value="_restart", out="_restarts")
    runs = numbered.select("processed_at", "batch_id", (F.col("_restarts") + 1).cast("int").alias("run"))
    return changelog.join(runs, ["processed_at", "batch_id"], "inner")


def drop_replays(changelog_with_runs: DataFrame) -> DataFrame:
    """Keep, for each (run, batch_id), only the copy with the earliest processed_at, and one row per key of it."""
    first = (changelog_with_runs.groupBy("run", "batch_id").agg(F.min("processed_at").alias("processed_at")))
    return (changelog_with_runs.join(first, ["run", "batch_id", "processed_at"], "left_semi")
            .groupBy("run", "batch_id", "processed_at", *KEY).agg(F.max("total_sum_amount").alias("total_sum_amount"))
            .select(changelog_with_runs.columns))


def current_totals(changelog: DataFrame) -> DataFrame:
    """Per key of the last run, the total of its row with the highest batch id."""
    runs = with_runs(changelog)
    last = runs.agg(F.max("run")).scalar()
    latest = F.max_by(F.struct("total_sum_amount", "batch_id"), "batch_id")
    return (runs.where(F.col("run") == last).groupBy(*KEY).agg(latest.alias("_l"))
            .select(*KEY, F.col("_l.total_sum_amount").alias("total_sum_amount"),
                    F.col("_l.batch_id").alias("batch_id")))


def regressions(changelog: DataFrame) -> DataFrame:
    """Rows where a key's running total went down or turned NaN within a run."""
    clean = drop_replays(with_runs(changelog))
    scanned = previous_in_order(clean, ["run", *KEY], "processed_at", ["batch_id"], value="total_sum_amount",
                                bucket_seconds=86400, prev_name="previous")
    cur, prev = F.col("total_sum_amount"), F.col("previous")
    went_nan = F.isnan(cur) & (F.col("seq") > 1) & ~F.coalesce(F.isnan(prev), F.lit(False))
    went_down = ~F.isnan(cur) & ~F.isnan(prev) & (cur < prev)
    return (scanned.where(F.coalesce(went_nan | went_down, F.lit(False)))
            .select("run", *KEY, "batch_id", "previous", cur.alias("current")))
