"""Jobs over the revenue changelog written by the running-totals query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import changelog as ops
from streamtally.sources.tables import read_table


def _changelog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "totals_changelog")


def current_totals_from_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Current revenue per source and state: latest batch of each key in the last run."""
    return ops.current_totals(_changelog(spark, base))


def changelog_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The changelog with each retried batch kept once (its first copy), plus run."""
    kept = ops.drop_replays(ops.with_runs(_changelog(spark, base)))
    return kept.select("source", "state", "total_sum_amount", "processed_at", "batch_id", "run")


def changelog_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Places where a key's running total went down or became NaN within a run."""
    return ops.regressions(_changelog(spark, base))
