"""Jobs over the link site's submissions, votes and link-store replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timeparts import utc_date, utc_hour
from streamtally.operators import links as ops
from streamtally.sources.tables import read_table
from streamtally.streaming import links as streams


def _post_intake(spark: SparkSession, base: str) -> DataFrame:
    return ops.post_intake(read_table(spark, base, "link_posts"))


def _vote_intake(spark: SparkSession, base: str) -> DataFrame:
    return ops.vote_intake(read_table(spark, base, "link_votes"))


def _posts(spark, base):
    return ops.accepted_posts(_post_intake(spark, base))


def _votes(spark, base):
    return ops.accepted_votes(_vote_intake(spark, base))


def link_post_intake(spark: SparkSession, base: str) -> DataFrame:
    """Every submission validated, with normalised URL, link id and store event."""
    return _post_intake(spark, base).select("submission_id", "url", "title", "reject_reason", "url_norm",
                                            "link_id", "event_json")


def link_vote_intake(spark: SparkSession, base: str) -> DataFrame:
    """Every vote validated: accepted when the id is a signed 64-bit decimal integer."""
    return _vote_intake(spark, base)


def post_rejections_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected submissions per UTC day and reason, and their share of the day."""
    intake = _post_intake(spark, base).withColumn("day", utc_date("received_at"))
    per_day = (intake.groupBy("day", "reject_reason").agg(F.count(F.lit(1)).alias("rejected")))
    day_total = F.sum("rejected").over(Window.partitionBy("day"))
    return (per_day.withColumn("share", F.col("rejected") / day_total)
            .where(F.col("reject_reason").isNotNull())
            .select("day", "reject_reason", "rejected", "share"))


def link_points(spark: SparkSession, base: str) -> DataFrame:
    """Points per posted link with its first URL and title."""
    return ops.link_points(_posts(spark, base), _votes(spark, base))


def link_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """All posted links ranked by points, with points labels."""
    return ops.leaderboard(link_points(spark, base))


def link_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Link ids shared by different normalised URLs."""
    urls = _posts(spark, base).select("link_id", "url_norm").distinct()
    return (urls.groupBy("link_id").agg(F.array_sort(F.collect_list("url_norm")).alias("urls"))
            .select("link_id", F.size("urls").cast("bigint").alias("url_count"), "urls")
            .where(F.col("url_count") >= 2))


def orphan_votes(spark: SparkSession, base: str) -> DataFrame:
    """Accepted votes for ids no accepted post produced, per id."""
    per_id = (_votes(spark, base).groupBy("link_id")
              .agg(F.count(F.lit(1)).alias("votes"), F.min("received_at").alias("first_vote"),
                   F.max("received_at").alias("last_vote")))
    posted = _posts(spark, base).select("link_id").distinct()
    return per_id.join(posted, "link_id", "left_anti")


def votes_per_link_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Accepted votes per UTC hour and link id."""
    return (_votes(spark, base).groupBy(utc_hour("received_at").alias("hour"), "link_id")
            .agg(F.count(F.lit(1)).alias("votes")))


def frequent_links_approx(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Link ids receiving at least ``share`` of all accepted votes.

    One pass over the votes: the per-id count is combined map-side, and the
    total comes from the same partial counts through a scalar subquery. The
    counts are exact, which meets any error bound an approximate sketch would.
    """
    per_id = _votes(spark, base).groupBy("link_id").agg(F.count(F.lit(1)).alias("votes"))
    total = per_id.agg(F.sum("votes")).scalar()
    return per_id.where(F.col("votes") >= F.lit(share) * total)


def trending_links_sliding(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Top links by votes in each 24-hour window sliding by one hour.

    Votes are counted per (hour, link) first; each hourly count then feeds the
    24 windows that contain its hour, so the expansion is over aggregated rows.
    The per-window top-k runs as a window-group limit before the final sort.
    """
    hourly = (_votes(spark, base).groupBy(utc_hour("received_at").alias("hour"), "link_id")
              .agg(F.count(F.lit(1)).alias("n")))
    expanded = hourly.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"), "hour", "link_id", "n")
    windows = (expanded.select((F.col("hour") - F.make_interval(hours=F.col("k"))).alias("window_start"),
                               "link_id", "n")
               .groupBy("window_start", "link_id").agg(F.sum("n").alias("votes")))
    w = Window.partitionBy("window_start").orderBy(F.col("votes").desc(), F.col("link_id").asc())
    return (windows.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top).select("window_start", "rank", "link_id", "votes"))


def link_index_render(spark: SparkSession, base: str) -> DataFrame:
    """Ranked link rows from the store's list replies, as the front page shows them."""
    return ops.explode_links(read_table(spark, base, "store_replies"))


def store_failures(spark: SparkSession, base: str) -> DataFrame:
    """Failed store replies with the first 1024 bytes of their body."""
    return ops.failed_replies(read_table(spark, base, "store_replies"))


def store_error_rate_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Store failure rate per UTC hour, route and backend."""
    replies = read_table(spark, base, "store_replies")
    agg = (replies.groupBy(utc_hour("received_at").alias("hour"), "route", "backend")
           .agg(F.count(F.lit(1)).alias("replies"),
                F.count_if(~F.col("status").between(200, 299)).alias("failures")))
    return agg.withColumn("failure_rate", F.col("failures") / F.col("replies"))


def link_points_stream(spark: SparkSession, base: str) -> DataFrame:
    """Link points kept current from the post and vote streams; returns the final table."""
    return streams.link_points_stream(spark, base)
