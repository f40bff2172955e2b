"""Alerts for web hosts that have stopped logging.

The stream keeps the first and last line of each host and half hour, which is all that silences longer
than that depend on. After each batch, the silences that follow from these are compared with the alerts
raised before: new ones are raised, ended ones are closed, and those that a late line disproves are withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import floor_to_seconds
from streamtally.streaming.changelog import append_batch, latest_rows
from streamtally.streaming.runner import RunDirs, new_run, start, table_stream

PART_SECONDS = 1800
ALERTS = "host string, last_seen timestamp, alert_at timestamp, back_at timestamp, event string, batch_id long"


def signs_of_life(lines: DataFrame) -> DataFrame:
    """The first and last line of each host and half hour."""
    return lines.groupBy("host", floor_to_seconds("received_at", PART_SECONDS).alias("part")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))


def silences(signs: DataFrame, seconds: int = 3600) -> DataFrame:
    """``(host, last_seen, alert_at, back_at)``: each time a host was silent for more than ``seconds``, at least ``PART_SECONDS``.

    A silence that nothing ended yet counts if some other host was heard later than ``seconds`` after it began.
    """
    limit = F.make_dt_interval(secs=F.lit(seconds))
    newest = signs.agg(F.max("last").alias("newest"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("part"))
    gaps = signs.select("host", F.col("last").alias("last_seen"), (F.col("last") + limit).alias("alert_at"), following.alias("back_at"))
    return (gaps.join(F.broadcast(newest), F.coalesce("back_at", "newest") > F.col("alert_at"))
            .select("host", "last_seen", "alert_at", "back_at"))


def alert_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """What changed since the alerts ``before``: ``event`` is ``raised``, ``back`` (its host returned, or earlier than known) or ``withdrawn``."""
    keys = ["host", "last_seen"]
    known = before.select(*keys, F.col("back_at").alias("_back"), F.lit(True).alias("_known"))
    event = F.when(F.col("_known").isNull(), "raised").when(~F.col("back_at").eqNullSafe(F.col("_back")), "back").alias("event")
    fresh = now.join(known, keys, "left").select(*now.columns, event).where("event is not null")
    return fresh.unionByName(before.select(now.columns).join(now, keys, "left_anti").withColumn("event", F.lit("withdrawn")))


def open_alerts(spark: SparkSession, run: RunDirs, below: int | None = None) -> DataFrame:
    """The alerts of ``run`` that stand, after all its batches or those with a number ``below``."""
    try:
        events = spark.read.schema(ALERTS).parquet(run.table("alerts"))
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        events = spark.createDataFrame([], ALERTS)
    if below is not None:
        events = events.where(F.col("batch_id") < below)
    last = F.max_by(F.struct("alert_at", "back_at", "event"), "batch_id").alias("_l")
    return events.groupBy("host", "last_seen").agg(last).where("_l.event <> 'withdrawn'").select("host", "last_seen", "_l.alert_at", "_l.back_at")


def silent_host_alerts(spark: SparkSession, base: str, seconds: int = 3600, notify: Callable[[DataFrame, int], None] | None = None,
                       run: RunDirs | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the access log until caught up; returns one row for each time a host was silent for over an hour.

    ``notify(changes, batch_id)`` gets the alerts that each batch raises, closes or withdraws. Called again with the same
    ``run``, the job goes on after the last batch, and a batch that runs again makes the same changes.
    """
    run = run or new_run(spark, "silent_host_alerts")
    signs = signs_of_life(table_stream(spark, base, "access_log_lines", max_files_per_trigger).select("host", "received_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, run.table("signs"))
        now = silences(latest_rows(spark, run.table("signs"), ["host", "part"], signs.schema), seconds)
        append_batch(alert_changes(now, open_alerts(spark, run, below=batch_id)), batch_id, run.table("alerts"), stamp=False)
        if notify:
            notify(spark.read.schema(ALERTS).parquet(run.table("alerts")).where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)
    start(signs, run.checkpoint, output_mode="update", foreach_batch=write).awaitTermination()
    return open_alerts(spark, run)
