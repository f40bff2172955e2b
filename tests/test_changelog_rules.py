"""Changelog reading on a hand-built history: two runs, a replayed batch, a NaN."""

import datetime as dt

from streamtally.operators.changelog import current_totals, drop_replays, regressions, with_runs


def _history(spark):
    def t(minute):
        return dt.datetime(2026, 1, 1, 10, minute)
    nan = float("nan")
    rows = [
        ("a", "x", 1.0, t(0), 0), ("b", "x", 5.0, t(0), 0),
        ("a", "x", 3.0, t(1), 1),
        ("a", "x", 7.0, t(2), 2), ("a", "x", 7.0, t(3), 2),      # batch 2 written twice
        ("a", "x", 6.0, t(4), 4), (None, None, 2.0, t(4), 4),    # a went down
        ("b", "x", nan, t(5), 5),                                # b turned NaN
        ("a", "x", 2.0, t(10), 0), (None, None, 9.0, t(10), 0),  # restart with a new checkpoint
        ("a", "x", 4.0, t(11), 1),
    ]
    return spark.createDataFrame(rows, "source string, state string, total_sum_amount double, "
                                       "processed_at timestamp, batch_id long")


def test_runs_and_current_totals(spark):
    h = _history(spark)
    runs = {(r.processed_at.minute, r.run) for r in with_runs(h).collect()}
    assert {m for m, run in runs if run == 2} == {10, 11}
    cur = {(r.source, r.state): (r.total_sum_amount, r.batch_id) for r in current_totals(h).collect()}
    assert cur == {("a", "x"): (4.0, 1), (None, None): (9.0, 0)}


def test_replays_kept_once(spark):
    kept = drop_replays(with_runs(_history(spark))).collect()
    assert len(kept) == 10
    assert sorted(r.processed_at.minute for r in kept if r.batch_id == 2) == [2]


def test_regressions(spark):
    got = sorted((r.run, r.source, r.batch_id, r.previous) for r in regressions(_history(spark)).collect())
    assert got == [(1, "a", 4, 7.0), (1, "b", 5, 5.0)]
