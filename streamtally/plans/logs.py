"""Jobs over the shipped access log and the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import seconds_between, utc_hour, utc_hour_of_day
from streamtally.operators import logs as ops
from streamtally.operators.orders import salted_join
from streamtally.sources.tables import read_table
from streamtally.streaming import logs as streams


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_access_log(read_table(spark, base, "access_log_lines"))


def _requests(spark: SparkSession, base: str, need_ts: bool = True) -> DataFrame:
    return ops.requests(_parsed(spark, base), need_ts=need_ts)


def access_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Access lines ingested as a checkpointed file stream and parsed; returns the
    table the stream appended to."""
    return streams.ingest_access_log(spark, base)


def app_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Application lines ingested as a checkpointed file stream and parsed from
    logfmt; returns the table the stream appended to."""
    return streams.ingest_app_log(spark, base)


def access_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (host, line) with its earliest arrival and copy count."""
    return (read_table(spark, base, "access_log_lines").groupBy("host", "line")
            .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")))


def late_access_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines that reached the shipper more than 60 seconds after being written."""
    delay = seconds_between("received_at", "ts")
    return (_requests(spark, base).where(delay > 60)
            .select("received_at", "host", "ts", delay.alias("delay_s")))


def traffic_profile(spark: SparkSession, base: str) -> DataFrame:
    """Request rate, failure rate, GET share and mean durations over the whole log."""
    return ops.traffic_profile(_requests(spark, base))


def traffic_profile_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The traffic profile per UTC hour and host; the rate is requests per 3600 s."""
    reqs = _requests(spark, base)
    prof = ops.traffic_profile(reqs, by=[utc_hour("ts").alias("hour"), F.col("host")])
    return prof.withColumn("per_second", F.col("requests") / F.lit(3600.0))


def request_metrics_5s(spark: SparkSession, base: str) -> DataFrame:
    """Requests and summed duration per 5-second interval, method and status."""
    return ops.request_metrics(_requests(spark, base), 5)


def request_metrics_5s_stream(spark: SparkSession, base: str) -> DataFrame:
    """The 5-second request metrics as a watermarked streaming aggregation."""
    return streams.request_metrics_stream(spark, base, "5 seconds")


def request_metrics_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Requests, summed duration per UTC hour, method and status, with window end."""
    out = ops.request_metrics(_requests(spark, base), 3600)
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "method", "status", "requests", "duration_ms")


def duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per UTC hour and method."""
    reqs = _requests(spark, base).where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], 10000)
    agg = reqs.groupBy(utc_hour("ts").alias("hour"), "method").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select("hour", "method", "requests", *[F.col("_q")[i].cast("bigint").alias(n)
                                                      for i, n in enumerate(("p50", "p95", "p99"))])


def duration_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative latency histogram per method with fixed bucket bounds."""
    return ops.duration_histogram(_requests(spark, base, need_ts=False))


def error_rate_alert_windows(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute windows with at least 20 requests and over 10% failures."""
    return ops.error_rate_windows(_requests(spark, base))


def request_count_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Minutes whose request count departs more than 3 sigma from the previous hour."""
    return ops.minute_anomalies(_requests(spark, base))


def _app(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_app_log(read_table(spark, base, "app_log_lines"))


def app_log_min_level(spark: SparkSession, base: str) -> DataFrame:
    """Application records at warn or above, plus records without a known level."""
    return ops.filter_level(_app(spark, base), "warn")


def app_error_counts(spark: SparkSession, base: str) -> DataFrame:
    """Errors per UTC hour and message, with the number of distinct instances."""
    errors = _app(spark, base).where(F.col("level") == "error")
    return (errors.groupBy(utc_hour("received_at").alias("hour"), "msg")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("instance").alias("instances")))


def latency_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    """Per method and UTC hour of day, learn the log-duration mean and spread, then
    score every request: z is its distance in standard deviations, anomalous
    when z is above 3."""
    reqs = (_requests(spark, base).where(F.col("duration_ms").isNotNull())
            .withColumn("hour_of_day", utc_hour_of_day("ts"))
            .withColumn("_log", F.log1p(F.col("duration_ms").cast("double"))))
    model = (reqs.groupBy("method", "hour_of_day")
             .agg(F.avg("_log").alias("_mu"), F.stddev_pop("_log").alias("_sigma"),
                  F.count(F.lit(1)).alias("_n")))
    scored = salted_join(reqs, model, ["method", "hour_of_day"])
    z = F.when(F.col("_sigma") > 0, (F.col("_log") - F.col("_mu")) / F.col("_sigma")).otherwise(F.lit(0.0))
    return scored.select("received_at", "host", "ts", "method", "hour_of_day", "duration_ms",
                         F.expm1("_mu").alias("typical_ms"), z.alias("z"), (z > 3).alias("anomalous"))


def error_budget_daily(spark: SparkSession, base: str, tolerated: float = 0.05, days: int = 30) -> DataFrame:
    """Per UTC day, how much of the tolerated failures the last ``days`` calendar days have used up.

    A line that was shipped twice counts once. ``budget_used`` above 1 means overspent.
    """
    lines = access_log_dedup(spark, base)
    number = F.floor(F.unix_micros("ts") / 86_400_000_000)
    daily = (ops.requests(ops.parse_access_log(lines)).groupBy(number.alias("_day"))
             .agg(F.count("*").alias("requests"), F.count_if(~F.col("status").between(200, 299)).alias("failures")))
    # One row per day reaches this window, however many requests there are.
    recent = Window.orderBy("_day").rangeBetween(1 - days, 0)
    return (daily.withColumns({"window_requests": F.sum("requests").over(recent), "window_failures": F.sum("failures").over(recent)})
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "requests", "failures", "window_requests", "window_failures",
                    (F.col("window_failures") / (tolerated * F.col("window_requests"))).alias("budget_used")))
