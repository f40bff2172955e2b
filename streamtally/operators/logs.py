"""Web-activity measures from parsed access and application logs.

All measures are grouped aggregates with map-side partial aggregation. The
minute-level anomaly scan is a sliding window over a dense per-minute series,
run per day with a 60-minute halo copied from the previous day, so no single
task holds the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.logs import LEVELS, access_fields, level_rank, logfmt_map
from streamtally.functions.timeparts import floor_to_seconds, seconds_between, utc_date
from streamtally.session import saved

HISTOGRAM_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One typed row per shipped access line; unparsed lines have ok false."""
    return lines.select("received_at", "host", *access_fields(F.col("line")))


def parse_app_log(lines: DataFrame) -> DataFrame:
    """logfmt application lines to a field map with level and message pulled out."""
    with_map = lines.select("received_at", "instance", logfmt_map(F.col("line")).alias("fields"))
    return with_map.select("received_at", "instance",
                           F.try_element_at("fields", F.lit("level")).alias("level"),
                           F.try_element_at("fields", F.lit("msg")).alias("msg"), "fields")


def filter_level(records: DataFrame, min_level: str = "warn") -> DataFrame:
    """Records at or above ``min_level``; records with no known level are kept."""
    threshold = LEVELS.index(min_level) + 1
    rank = level_rank(F.col("level"))
    return records.where((rank >= threshold) | (rank == 0))


def requests(parsed: DataFrame, need_ts: bool = True) -> DataFrame:
    """Parsed requests usable for measures."""
    cond = F.col("ok")
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    return parsed.where(cond)


def _is_failure():
    return ~F.col("status").between(200, 299)


def traffic_measures() -> list:
    n = F.count(F.lit(1))
    return [
        n.alias("requests"),
        F.try_divide(F.count_if(_is_failure()), n).alias("failure_rate"),
        F.try_divide(F.count_if(F.col("method") == "GET"), n).alias("get_share"),
        F.avg(F.when(F.col("method") == "GET", F.col("duration_ms"))).alias("get_mean_ms"),
        F.avg(F.when(F.col("method") == "POST", F.col("duration_ms"))).alias("post_mean_ms"),
    ]


def traffic_profile(reqs: DataFrame, by: Sequence = ()) -> DataFrame:
    """Request count, rate, failure rate, GET share and mean GET/POST duration."""
    agg = reqs.groupBy(*by).agg(*traffic_measures(), F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    span = seconds_between("_t1", "_t0")
    per_second = F.when(span > 0, F.col("requests") / span)
    return agg.select(*[F.col(c) for c in agg.columns[:len(by)]], "requests", per_second.alias("per_second"),
                      "failure_rate", "get_share", "get_mean_ms", "post_mean_ms")


def request_metrics(reqs: DataFrame, seconds: int, by: Sequence[str] = ("method", "status")) -> DataFrame:
    """Request count and summed duration per epoch-aligned interval and labels."""
    return (reqs.groupBy(floor_to_seconds("ts", seconds).alias("window_start"), *by)
            .agg(F.count(F.lit(1)).alias("requests"), F.try_sum("duration_ms").alias("duration_ms")))


def duration_histogram(reqs: DataFrame, bounds: Sequence[int] = HISTOGRAM_BOUNDS_MS) -> DataFrame:
    """Cumulative request counts per method for each upper bound (null = +Inf)."""
    d = F.col("duration_ms")
    counts = [F.count_if(d <= b).alias(f"le_{b}") for b in bounds]
    agg = reqs.where(d.isNotNull()).groupBy("method").agg(*counts, F.count(F.lit(1)).alias("le_inf"))
    buckets = [F.struct(F.lit(b).cast("bigint").alias("le"), F.col(f"le_{b}").alias("requests")) for b in bounds]
    buckets.append(F.struct(F.lit(None).cast("bigint").alias("le"), F.col("le_inf").alias("requests")))
    return agg.select("method", F.inline(F.array(*buckets)))


def error_rate_windows(reqs: DataFrame, seconds: int = 300, threshold: float = 0.10,
                       min_requests: int = 20) -> DataFrame:
    """Windows whose failure share is above ``threshold`` with enough requests."""
    agg = (reqs.groupBy(floor_to_seconds("ts", seconds).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_if(_is_failure()).alias("failures")))
    rate = F.col("failures") / F.col("requests")
    return (agg.where((F.col("requests") >= min_requests) & (rate > threshold))
            .select("window_start", "requests", "failures", rate.alias("failure_rate")))


def minute_anomalies(reqs: DataFrame, lookback: int = 60, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose request count is more than ``sigmas`` population standard
    deviations from the mean of the ``lookback`` preceding minutes.

    The series is dense from the first to the last minute with a request.
    """
    # Written once: the steps below read the counts several times, and the log is long.
    per_minute = saved(reqs.groupBy(floor_to_seconds("ts", 60).alias("minute")).agg(F.count(F.lit(1)).alias("requests")), "minute-counts")
    bounds = per_minute.agg(F.min("minute").alias("m0"), F.max("minute").alias("m1"))
    days = bounds.select("m0", "m1", F.explode(F.sequence(utc_date("m0"), utc_date("m1"))).alias("day"))
    day_start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400)
    day_end = day_start + F.expr("INTERVAL 1439 MINUTES")
    first = F.greatest(day_start, F.col("m0"))
    last = F.least(day_end, F.col("m1"))
    minutes = (days.repartition("day")
               .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute")))
    series = (minutes.join(per_minute, "minute", "left")
              .select("minute", F.coalesce("requests", F.lit(0)).alias("requests"),
                      utc_date("minute").alias("part"), F.lit(False).alias("halo")))
    minute_of_day = (F.unix_micros("minute") / 60_000_000).cast("bigint") % 1440
    halo = (series.where(minute_of_day >= 1440 - lookback)
            .select("minute", "requests", F.date_add("part", 1).alias("part"), F.lit(True).alias("halo")))
    w = Window.partitionBy("part").orderBy("minute").rowsBetween(-lookback, -1)
    stats = (series.unionByName(halo)
             .select("minute", "requests", "halo",
                     F.count(F.lit(1)).over(w).alias("_n"),
                     F.avg("requests").over(w).alias("mean"),
                     F.stddev_pop("requests").over(w).alias("stddev")))
    return (stats.where(~F.col("halo") & (F.col("_n") == lookback) & (F.col("stddev") > 0)
                        & (F.abs(F.col("requests") - F.col("mean")) > F.lit(sigmas) * F.col("stddev")))
            .select("minute", "requests", "mean", "stddev"))
