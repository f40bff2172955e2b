"""Buyer and audit jobs on small tables with known answers. All orders are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamtally.plans import audits, buyers

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def messages(spark, base, values, day=5):
    """An order topic with one message per value, text or a dictionary."""
    rows = [(0, i, dt.datetime(2026, 1, day, 1, tzinfo=UTC) + i * dt.timedelta(seconds=1), (v if isinstance(v, str) else json.dumps(v)).encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary").write.parquet(f"{base}/order_messages.parquet")
    return str(base)


def test_feed_quality_tells_missing_from_unreadable(spark, tmp_path):
    base = messages(spark, tmp_path, ['{"total": 1.5, "order_id": ""}', '{"total": null}', '{"total": NaN}', '{"total": "NaN"}', '{"total": ""}', '{"total": {"a": 1}}',
                                      "{}", "{bad", "", '{"total": "1,5", "quantity": "1e2", "created_at": "soon"}'])
    got = {r.field: (r.records, r.missing, r.unreadable) for r in audits.order_feed_quality(spark, base).collect()}
    assert len(got) == 9 and got["total"] == (8, 3, 3) and got["quantity"] == (8, 7, 1) and got["created_at"] == (8, 7, 1) and got["order_id"] == (8, 7, 0)


def test_restatement_counts_orders_and_customers_once(spark, tmp_path):
    base = messages(spark, tmp_path, [{"order_id": "a", "customer_id": 1, "total": 1}, {"order_id": "a", "customer_id": 1, "total": 3}, {"order_id": "b", "customer_id": 2, "total": 5},
                                      {"order_id": "c", "customer_id": 9, "total": 7}, {"order_id": "d", "customer_id": 3}])
    customers = [(1, "web", "CA"), (1, "web", "CA"), (2, "web", "CA"), (2, "web", "NY"), (3, None, "TX")]
    spark.createDataFrame(customers, "customer_id long, source string, state string").write.parquet(f"{base}/customer_dim.parquet")
    got = {(r.source, r.state): (r.orders, r.reported, r.restated) for r in audits.revenue_restatement(spark, base).collect()}
    assert got == {("web", "CA"): (1, 13.0, 3.0), ("web", "NY"): (0, 5.0, None), ("web", None): (1, None, 5.0), (None, "TX"): (1, None, None)}


def test_changelog_faults(spark):
    orders = spark.createDataFrame([(1, 0, "7", 10.0), (1, 1, " 7.0", 5.0), (1, 3, "7", float("nan")), (1, 3, "8", 1.0), (2, 0, "7", 2.0)], "run_id long, batch_id long, customer_id string, total double")
    customers = spark.createDataFrame([(7, "web", None), (8, "web", "CA")], "customer_id long, source string, state string")
    log = [(1, 0, "web", None, 1, 10.0), (1, 1, "web", None, 2, 15.0), (1, 1, "web", None, 3, 15.0), (1, 3, "web", None, 4, 15.0), (1, 3, "web", "CA", 5, 1.0), (2, 0, "web", None, 6, 2.0)]
    faults = lambda rows: sorted((tuple(r) for r in audits.changelog_faults(orders, spark.createDataFrame(
        rows, "run_id long, batch_id long, source string, state string, entry_id long, total_sum_amount double"), customers).collect()), key=str)
    assert faults(log) == []
    assert faults([r for r in log if r[4] not in (2, 3)]) == [(1, 1, "web", None, None, None, 15.0)]
    assert faults([*log[:5], (2, 0, "web", None, 6, 2.5), (2, 9, "app", "CA", 7, None)]) == [(2, 0, "web", None, 6, 2.5, 2.0)]
    assert faults([*log, (1, 2, "web", "CA", 8, 0.0)]) == [(1, 2, "web", "CA", 8, 0.0, None)]


def test_products_bought_together_with_one_large_basket(spark):
    rng = random.Random(1)
    baskets = {c: set(rng.sample(range(60), rng.randrange(1, 8))) for c in range(80)} | {99: set(range(60))}
    rows = [(c, p) for c, own in baskets.items() for p in own] * 2
    both = defaultdict(Counter)
    for own in baskets.values():
        for a in own:
            both[a].update(own - {a})
    count = Counter(p for own in baskets.values() for p in own)
    want = sorted((a, rank, b, count[a], n, n / count[a]) for a, others in both.items() for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5], 1))
    table = spark.createDataFrame(rows, "customer long, product long")
    for block in (7, 500):
        assert sorted(map(tuple, buyers.bought_together(table, block=block).collect())) == want


def test_later_orders_change_only_who_returned(spark):
    rng, cutoff = random.Random(2), dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(c, cutoff - rng.random() * 60 * DAY) for c in range(200) for _ in range(1 + (c % 5) ** 2)]
    later = [(c, cutoff + rng.random() * 29 * DAY) for c in range(200) if c % 5 > 2] + [(0, cutoff + 30 * DAY), (999, cutoff)]
    frame = lambda r: spark.createDataFrame(r, "key long, created_at timestamp")
    before = {r.customer_id: r for r in buyers.return_chances(frame(rows), cutoff).collect()}
    after = {r.customer_id: r for r in buyers.return_chances(frame(rows + later), cutoff).collect()}
    assert set(before) == set(after) == set(range(200))
    assert all(before[c].chance == pytest.approx(after[c].chance) and before[c].orders == after[c].orders == 1 + (c % 5) ** 2 for c in before)
    assert not any(r.returned for r in before.values()) and {c for c, r in after.items() if r.returned} == {c for c in after if c % 5 > 2}
    mean = lambda kind: sum(r.chance for r in after.values() if r.returned == kind) / sum(r.returned == kind for r in after.values())
    assert mean(True) > mean(False) + 0.1


def test_return_chance_without_any_history(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2026, 2, 20, tzinfo=UTC))], "key long, created_at timestamp")
    assert [r.chance for r in buyers.return_chances(orders, dt.datetime(2026, 3, 1, tzinfo=UTC)).collect()] == [0.5]


def test_active_buyers_from_stored_days(spark, tmp_path):
    store, start = str(tmp_path / "days"), dt.datetime(2026, 1, 1, 12, tzinfo=UTC)
    orders = spark.range(60_000).select((F.col("id") % 17_000).alias("key"), (F.lit(start) + F.make_dt_interval(F.col("id") % 40)).alias("created_at"))
    late = F.col("id") % 3 == 0
    frame = orders.withColumn("id", F.monotonically_increasing_id())
    for part in (frame.where(~late), frame.where(late), frame.where(late)):  # the last part is added twice
        buyers.add_buyers(spark, store, part.drop("id"))
    days = defaultdict(set)
    for r in orders.collect():
        days[r.created_at.astimezone(UTC).date()].add(r.key)
    got = buyers.buyers_within(buyers.read_buyers(spark, store), (1, 3, 40)).collect()
    assert len(got) == 3 * 40
    for r in got:
        exact = len(set().union(*(days[r.day - i * DAY] for i in range(r.span_days))))
        assert abs(r.buyers - exact) <= 0.05 * exact
