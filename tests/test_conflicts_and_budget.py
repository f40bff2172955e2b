"""Archive conflicts and the error budget on small made-up tables."""

import datetime as dt

from streamtally.plans.logs import error_budget_daily
from streamtally.plans.orders import order_archive_conflicts


def test_corrections_of_archived_orders(spark, tmp_path):
    totals = ["1", "1", '"NaN"', '"NaN"', "null", "1"]
    rows = [(0, i, dt.datetime(2026, 1, 1 + i), f'{{"order_id": "a", "total": {t}}}'.encode()) for i, t in enumerate(totals)]
    rows += [(1, 0, dt.datetime(2026, 1, 1), b'{"order_id": "b", "total": 5}'), (1, 1, dt.datetime(2026, 1, 2), b'{"total": 5}')]
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary").write.parquet(f"{tmp_path}/order_messages.parquet")
    got = order_archive_conflicts(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.order_id, r.offset, str(r.old_total), str(r.new_total)) for r in got] == [("a", 2, "1.0", "nan"), ("a", 4, "nan", "None"), ("a", 5, "None", "1.0")]


def test_budget_looks_back_over_calendar_days(spark, tmp_path):
    def line(day, status, ms):
        return f"2026-{day}T00:00:00+00:00 level=info method=GET url=/ status={status} duration={ms}ms"
    lines = [line("01-01", 500, 1), line("01-01", 500, 1), line("01-01", 200, 1), line("01-30", 200, 1), line("01-31", 200, 1), line("01-31", 200, 2), "junk"]
    spark.createDataFrame([(dt.datetime(2026, 2, 1), "h", x) for x in lines], "received_at timestamp, host string, line string").write.parquet(f"{tmp_path}/access_log_lines.parquet")
    got = error_budget_daily(spark, str(tmp_path)).orderBy("day").collect()
    assert [(r.day.isoformat()[5:], r.requests, r.failures, r.window_requests, r.window_failures, round(r.budget_used, 3)) for r in got] == [
        ("01-01", 2, 1, 2, 1, 10.0), ("01-30", 1, 0, 3, 1, 6.667), ("01-31", 2, 0, 3, 0, 0.0)]
