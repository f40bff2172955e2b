"""Link points maintained incrementally from the post and vote streams.

Posts and votes are unioned into one event stream keyed by (link_id, url_norm)
-- votes have no URL -- and summed in one stateful aggregation in update mode.
Each micro-batch appends the touched keys' current values to a changelog,
partitioned by batch id and overwritten on replay, so a retried batch replaces
its rows. The current points are the latest row per key, folded per link id:
a vote that arrives before its link's first post counts once the post exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators import links as ops
from streamtally.streaming.changelog import append_batch, latest_rows
from streamtally.streaming.runner import new_run, start, table_stream

_FIRST = T.StructType([T.StructField("received_at", T.TimestampType()),
                       T.StructField("submission_id", T.LongType()),
                       T.StructField("title", T.StringType())])


def link_events(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Accepted posts and votes as one event shape."""
    p = ops.accepted_posts(ops.post_intake(posts)).select(
        "link_id", "url_norm", F.struct("received_at", "submission_id", "title").cast(_FIRST).alias("first"),
        F.lit(1).cast("bigint").alias("posts"), F.lit(0).cast("bigint").alias("votes"))
    v = ops.accepted_votes(ops.vote_intake(votes)).select(
        "link_id", F.lit(None).cast("string").alias("url_norm"), F.lit(None).cast(_FIRST).alias("first"),
        F.lit(0).cast("bigint").alias("posts"), F.lit(1).cast("bigint").alias("votes"))
    return p.unionByName(v)


def fold_points(state: DataFrame) -> DataFrame:
    """Current per-(link_id, url_norm) state to one row per posted link."""
    posted = state.where(F.col("url_norm").isNotNull() & (F.col("posts") > 0))
    first = F.min(F.struct(F.col("first.received_at"), F.col("first.submission_id"), "url_norm",
                           F.col("first.title").alias("title")))
    summary = (posted.groupBy("link_id")
               .agg(first.alias("_f"), F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("distinct_urls")))
    points = state.groupBy("link_id").agg(F.sum("votes").alias("points"))
    return (summary.join(points, "link_id", "left")
            .select("link_id", F.col("_f.url_norm").alias("url"), F.col("_f.title").alias("title"),
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "posts", "distinct_urls"))


def link_points_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                       run=None) -> DataFrame:
    """Run (or resume) the points query and write the current points table."""
    run = run or new_run(spark, "link_points_stream")
    events = link_events(table_stream(spark, base, "link_posts", max_files_per_trigger),
                         table_stream(spark, base, "link_votes", max_files_per_trigger))
    state = (events.groupBy("link_id", "url_norm")
             .agg(F.min("first").alias("first"), F.sum("posts").alias("posts"), F.sum("votes").alias("votes")))
    changelog = run.table("changelog")
    query = start(state, run.checkpoint, output_mode="update",
                  foreach_batch=lambda df, batch_id: append_batch(df, batch_id, changelog))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = fold_points(latest_rows(spark, changelog, ["link_id", "url_norm"], state.schema))
    current.write.mode("overwrite").parquet(run.table("current_points"))
    return spark.read.parquet(run.table("current_points"))


__all__ = ["link_events", "fold_points", "link_points_stream"]
