"""Jobs on small tables with known answers. All posts, votes, lines and messages are made up for the tests."""

import datetime as dt
import hashlib
import time

import pytest

from streamtally.operators.links import vote_events, vote_intake
from streamtally.operators.logs import parse_access_log
from streamtally.plans import links, logs
from streamtally.sources.files import read_logs


def at(hour, minute=0, day=5, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second)


def link_of(url):
    return int(hashlib.sha1(url.encode()).hexdigest()[:4], 16)


FIRST = link_of("http://a.com/1")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("site"))
    posts = [(1, at(10), "url=a.com/1&title=A"), (2, at(11), "url=a.com/1&title=B"), (3, at(12), "url=&title=C"), (4, at(9, day=6), "url=b.com&title=")]
    spark.createDataFrame(posts, "submission_id long, received_at timestamp, form string").write.parquet(f"{base}/link_posts.parquet")
    votes = [(1, at(10, 5), FIRST), (2, at(10, 50), FIRST), (3, at(11, 10), FIRST), (4, at(11, 20), 99999), (5, at(11), "x")]
    spark.createDataFrame([(i, t, "", f"id={v}") for i, t, v in votes], "vote_id long, received_at timestamp, query string, form string").write.parquet(f"{base}/link_votes.parquet")
    replies = [(1, at(1), "/", 200, "ok"), (2, at(1), "/", 500, "é" * 600), (3, at(1), "/vote", 404, None)]
    spark.createDataFrame(replies, "reply_id long, received_at timestamp, route string, status int, body string").write.parquet(f"{base}/store_replies.parquet")
    app = [("a", "level=info msg=x"), ("a", "level=warn msg=x"), ("a", "level=error msg=x"), ("b", "level=error msg=x"), ("b", "level=error msg=y"), ("b", "started")]
    spark.createDataFrame([(at(3), i, line) for i, line in app], "received_at timestamp, instance string, line string").write.parquet(f"{base}/app_log_lines.parquet")
    return base


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rejected_posts(spark, site):
    assert rows(links.post_rejections_by_reason(spark, site)) == [(at(0).date(), "empty url", 1, pytest.approx(1 / 3)), (at(0, day=6).date(), "empty title", 1, 1.0)]


def test_votes(spark, site):
    assert rows(links.link_leaderboard(spark, site)) == [(1, FIRST, "http://a.com/1", "A", 3, "3 points")]
    assert rows(links.orphan_votes(spark, site)) == [(99999, 1, at(11, 20), at(11, 20))]
    assert rows(links.votes_per_link_hourly(spark, site)) == [(at(10), FIRST, 2), (at(11), FIRST, 1), (at(11), 99999, 1)]
    assert rows(links.frequent_links_approx(spark, site, share=0.5)) == [(FIRST, 3)]
    assert rows(links.trending_links_sliding(spark, site, top=1)) == [
        (at(11, day=4) + dt.timedelta(hours=h), 1, FIRST, 2 if h == 0 else 1 if h == 24 else 3) for h in range(25)]
    events = vote_events(vote_intake(spark.read.parquet(f"{site}/link_votes.parquet")))
    assert rows(events)[3] == (4, '{"ID":99999}') and events.count() == 4


def test_links_that_share_an_id(spark, tmp_path):
    urls = [f"http://a.com/{i}" for i in range(2000)]
    spark.createDataFrame([(i, at(1), f"url={u}&title=t") for i, u in enumerate(urls)], "submission_id long, received_at timestamp, form string").write.parquet(f"{tmp_path}/link_posts.parquet")
    of = {}
    for u in urls:
        of.setdefault(link_of(u), []).append(u)
    want = sorted((i, len(us), sorted(us)) for i, us in of.items() if len(us) > 1)
    assert want and rows(links.link_id_collisions(spark, str(tmp_path))) == want


def test_store_failures_keep_whole_sizes(spark, site):
    got = {r.reply_id: (r.body_head and bytes(r.body_head), r.body_bytes) for r in links.store_failures(spark, site).collect()}
    assert got == {2: ("é".encode() * 512, 1200), 3: (None, None)}


def test_application_levels(spark, site):
    assert sorted((r.level or "", r.instance) for r in logs.app_log_min_level(spark, site).collect()) == [("", "b"), ("error", "a"), ("error", "b"), ("error", "b"), ("warn", "a")]
    assert rows(logs.app_error_counts(spark, site)) == [(at(3), "x", 2, 2), (at(3), "y", 1, 1)]


def access(spark, base, requests):
    lines = [(t, "h", f"{t.isoformat()}+00:00 level=info method=GET url=/ status=200 duration={ms}ms") for t, ms in requests]
    spark.createDataFrame(lines, "received_at timestamp, host string, line string").write.parquet(f"{base}/access_log_lines.parquet")
    return str(base)


def test_latency(spark, tmp_path):
    base = access(spark, tmp_path, [(at(1, i % 60), i) for i in range(1, 101)] + [(at(2, i), 10) for i in range(20)] + [(at(2), 10_000)])
    assert rows(logs.duration_percentiles(spark, base)) == [(at(1), "GET", 100, 50, 95, 99), (at(2), "GET", 21, 10, 10, 10_000)]
    scored = logs.latency_anomaly_model(spark, base)
    assert scored.count() == 121
    slow = scored.where("anomalous").collect()
    assert [(r.duration_ms, r.hour_of_day) for r in slow] == [(10_000, 2)] and slow[0].z == pytest.approx(20 ** 0.5)


def test_a_busy_minute_stands_out(spark, tmp_path):
    start = at(23, 30)
    counts = [1 + i % 2 for i in range(60)] + [10, 1]
    base = access(spark, tmp_path, [(start + dt.timedelta(minutes=i, seconds=s), 1) for i, n in enumerate(counts) for s in range(n)])
    assert rows(logs.request_count_anomalies(spark, base)) == [(at(0, 30, day=6), 10, 1.5, pytest.approx(0.5))]


def test_log_files_name_their_host(spark, tmp_path):
    (tmp_path / "web 1").mkdir()
    (tmp_path / "web 1" / "access.log").write_text("2026-01-05T01:00:00+00:00 level=info method=GET url=/ status=200 duration=5ms\njunk\n")
    assert sorted((r.host, r.ok, r.received_at is not None) for r in parse_access_log(read_logs(spark, f"{tmp_path}/*")).collect()) == [("web 1", False, True), ("web 1", True, True)]


@pytest.fixture()
def shop(spark, tmp_path):
    values = ['{"order_id": "a", "customer_id": 1, "total": 1}', '{"order_id": "a", "customer_id": 1, "total": 2}', '{"order_id": "b", "customer_id": 1, "total": 5}',
              '{"order_id": "b", "customer_id": 1, "total": 5}', '{"customer_id": 1}']
    records = [(0, i, at(i), v.encode()) for i, v in enumerate(values)]
    spark.createDataFrame(records, "partition int, offset long, timestamp timestamp, value binary").coalesce(1).write.parquet(f"{tmp_path}/order_messages.parquet")
    return str(tmp_path)
