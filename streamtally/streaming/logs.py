"""Log ingestion and interval metrics as streams over complete log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import logs as ops
from streamtally.streaming.runner import RunDirs, new_run, run_to_table, table_stream


def ingest_access_log(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                      run: RunDirs | None = None) -> DataFrame:
    """Parse access lines as they arrive and append them, unparsed ones with ok false.
    Called again with the same ``run``, it goes on after the last line read."""
    lines = table_stream(spark, base, "access_log_lines", max_files_per_trigger)
    return run_to_table(spark, ops.parse_access_log(lines), run or new_run(spark, "access_log_ingest"))


def ingest_app_log(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                      run: RunDirs | None = None) -> DataFrame:
    """Parse logfmt application lines as they arrive and append them.
    Called again with the same ``run``, it goes on after the last line read."""
    lines = table_stream(spark, base, "app_log_lines", max_files_per_trigger)
    return run_to_table(spark, ops.parse_app_log(lines), run or new_run(spark, "app_log_ingest"))


def request_metrics_stream(spark: SparkSession, base: str, interval: str = "5 seconds",
                           delay: str = "1 minute") -> DataFrame:
    """Requests and summed duration per interval, method and status.

    Append mode: an interval is written once, when the watermark (latest
    request time minus ``delay``) passes its end; requests arriving after that
    are dropped, as a scraper would never see them.
    """
    lines = table_stream(spark, base, "access_log_lines")
    reqs = ops.requests(ops.parse_access_log(lines))
    agg = (reqs.withWatermark("ts", delay)
           .groupBy(F.window("ts", interval).alias("w"), "method", "status")
           .agg(F.count(F.lit(1)).alias("requests"), F.try_sum("duration_ms").alias("duration_ms"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "method", "status", "requests", "duration_ms"))
    return run_to_table(spark, agg, new_run(spark, "request_metrics_stream"))
