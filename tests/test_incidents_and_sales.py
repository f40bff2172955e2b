"""Outages, vote audits and the daily sales table, on rows made up for the tests and against plain loops."""

import datetime as dt
from collections import Counter, defaultdict

from conftest import assert_rows_match
from streamtally.plans import incidents, links, logs
from streamtally.streaming.sales import daily_sales_refresh


def at(second: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_outages_end_with_the_next_success(spark):
    rows = [("a", 0, 200), ("a", 1, 500), ("a", 2, 404), ("a", 3, 200), ("a", 4, 500), ("a", 5, 500), ("a", 5, 201), ("a", 90000, 500), ("a", 200000, 500),
            ("b", 1, 500), ("b", 1, 500), ("c", 1, 500), (None, 1, 500), (None, 2, 500)]
    requests = spark.createDataFrame([(h, at(s), x) for h, s, x in rows], "host string, ts timestamp, status int")
    want = [("a", at(1), at(2), at(3), 2), ("a", at(90000), at(200000), None, 2), ("b", at(1), at(1), None, 2), (None, at(1), at(2), None, 2)]
    assert_rows_match(incidents.outages(requests).collect(), want)


def test_errors_and_failures_during_an_outage(spark):
    spans = spark.createDataFrame([("a", at(10), at(10), None, 2), ("a", at(100), at(40_000_000), None, 2), ("b", at(3), at(4), at(5), 2)],
                                  "host string, started_at timestamp, ended_at timestamp, recovered_at timestamp, requests long")
    errors = spark.createDataFrame([(at(10), "z"), (at(10), "B"), (at(10), None), (at(10), None), (at(99), "x"), (at(100), "x"), (at(39_999_999), "y"), (at(40_000_000), "y"),
                                    (at(40_000_001), "x")], "received_at timestamp, msg string")
    failures = spark.createDataFrame([(at(10),), (at(20_000_000),), (at(2),)], "received_at timestamp")
    got = incidents.explained_outages(spans, errors, failures).select("host", "started_at", "app_errors", "top_error", "store_failures").collect()
    assert_rows_match(got, [("a", at(10), 4, "B", 1), ("a", at(100), 3, "y", 1), ("b", at(3), 0, None, 0)])


def test_outages_equal_a_loop_over_the_log(spark, base):
    moments = defaultdict(list)
    for r in logs.ops.parse_access_log(logs.access_log_dedup(spark, base)).where("ok and ts is not null").collect():
        moments[r.host, r.ts].append(r.status)
    want, run = [], []
    for (host, ts), statuses in sorted(moments.items()) + [(("", None), [200])]:
        fine = any(200 <= s < 300 for s in statuses)
        if run and (fine or host != run[0][0]):
            if sum(n for *_, n in run) > 1:
                want.append((run[0][0], run[0][1], run[-1][1], ts if host == run[0][0] else None, sum(n for *_, n in run)))
            run = []
        if not fine:
            run.append((host, ts, len(statuses)))
    errors = [(r.received_at, r.msg) for r in logs.app_log_min_level(spark, base).where("level = 'error'").collect()]
    failures = [r.received_at for r in links.store_failures(spark, base).collect()]
    full = []
    for host, start, end, back, n in want:
        during = [m for t, m in errors if start <= t <= end]
        counts = Counter(m for m in during if m is not None)
        top = min(counts, key=lambda m: (-counts[m], m), default=None)
        full.append((host, start, end, back, n, len(during), top, sum(start <= t <= end for t in failures)))
    assert len(full) > 5
    assert_rows_match(incidents.site_outages(spark, base).collect(), full)


def test_votes_count_until_the_reply(spark):
    listed = spark.createDataFrame([(1, 1, "x", at(5), 7, 2), (1, 2, "x", at(5), 7, 3), (2, 1, "y", at(100_000), 7, 3), (3, 1, "y", at(1), 8, 0), (4, 1, "y", at(1), 9, 1)],
                                   "reply_id long, rank long, backend string, received_at timestamp, link_id long, points long")
    votes = spark.createDataFrame([(7, at(5)), (7, at(5)), (7, at(6)), (7, at(99_000)), (8, at(2)), (8, None)], "link_id long, received_at timestamp")
    assert_rows_match(incidents.miscounted_links(listed, votes).collect(), [(1, 2, "x", at(5), 7, 3, 2), (2, 1, "y", at(100_000), 7, 3, 4), (4, 1, "y", at(1), 9, 1, 0)])


def test_vote_audit_equals_a_loop(spark, base):
    votes = defaultdict(list)
    for r in links.link_vote_intake(spark, base).where("reject_reason is null").collect():
        votes[r.link_id].append(r.received_at)
    replies = {r.reply_id: r for r in spark.read.parquet(f"{base}/store_replies.parquet").collect()}
    want = []
    for r in links.link_index_render(spark, base).collect():
        reply = replies[r.reply_id]
        counted = sum(t <= reply.received_at for t in votes[r.link_id])
        if counted != r.points:
            want.append((r.reply_id, r["rank"], reply.backend, reply.received_at, r.link_id, r.points, counted))
    assert want
    assert_rows_match(incidents.link_store_audit(spark, base).collect(), want)


ORDERS = ['{"order_id": 1, "created_at": "2026-01-01T10:00:00", "product_id": 5, "quantity": 2, "customer_id": 1, "total": 10}',
          '{"order_id": 2, "created_at": "2026-01-02T10:00:00", "product_id": 6, "quantity": null, "customer_id": 2, "total": "NaN"}',
          '{"order_id": 3, "created_at": "2026-01-02T11:00:00", "product_id": 5, "quantity": 1, "customer_id": 3, "total": 4}',
          '{"order_id": 1, "created_at": "2026-01-02T10:00:00", "product_id": 5, "quantity": 3, "customer_id": 1.0, "total": 11}',  # moves to the next day
          '{"order_id": 4, "created_at": "junk", "product_id": "x", "quantity": 1, "customer_id": 1, "total": 1}',
          '{"order_id": 5, "created_at": "2025-12-30T00:00:00", "product_id": 5, "quantity": 1, "customer_id": 1, "total": 2}', "{bad", '{"total": 3}']
SOLD = [(dt.date(2026, 1, 2), "Cups", "web", None, 1, 3, 11.0), (dt.date(2026, 1, 2), None, None, "CA", 1, None, None), (dt.date(2026, 1, 2), "Cups", None, None, 1, 1, 4.0),
        (None, None, "web", None, 1, 1, 1.0), (dt.date(2025, 12, 30), "Cups", "web", None, 1, 1, 2.0)]


def shop(spark, folder, order):
    """Tables of a made-up shop whose messages arrive in the given order, one file each."""
    for i in order:
        row = [(0, i, at(i), ORDERS[i].encode())]
        spark.createDataFrame(row, "partition int, offset long, timestamp timestamp, value binary").coalesce(1).write.mode("append").parquet(f"{folder}/order_messages.parquet")
    customers = [(1, "web", "CA"), (1, "web", "NY"), (2, None, "CA"), (2, "web", "CA"), (2, "web", "CA")]
    spark.createDataFrame(customers, "customer_id long, source string, state string").write.mode("overwrite").parquet(f"{folder}/customer_dim.parquet")
    spark.createDataFrame([(5, "Cups")], "product_id long, category string").write.mode("overwrite").parquet(f"{folder}/product_catalog.parquet")
    return str(folder)
