"""Link-site rules on hand-written forms and documents (made up for the test)."""

from pyspark.sql import functions as F

from streamtally.functions.forms import link_id, normalize_url
from streamtally.operators.links import explode_links, post_intake, vote_intake


def test_url_vectors(spark):
    cases = [("example.com/a", "http://example.com/a", 21850), ("//example.com/a", "http://example.com/a", 21850),
             ("ftp://example.com/a", "http://example.com/a", 21850),
             ("HTTPS://example.com/a", "https://example.com/a", 50413),
             ("mailto:a@example.com", "http:a@example.com", 22625), ("localhost:8080/x", "http:8080/x", 63552)]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select(normalize_url(F.col("u")).alias("n")).select("n", link_id(F.col("n")).alias("id")).collect()
    assert [(r.n, r.id) for r in got] == [(c[1], c[2]) for c in cases]


def test_post_validation(spark):
    forms = ["url=&title=x", "url=http%3A%2F%2Fexample.com%2F%25zz&title=x", "url=example.com%2Fa&title=+%E2%80%83",
             "url=example.com/%zz&title=x", "title=A+b&url=+example.com%2Fa+", "url=%3Ax&title=t",
             "url=a&url=b&title=t"]
    df = spark.createDataFrame([(i, "2026-01-01 00:00:00", f) for i, f in enumerate(forms)],
                               "submission_id long, received_at string, form string")
    got = {r.submission_id: r for r in post_intake(df.withColumn("received_at", F.col("received_at").cast("timestamp"))).collect()}
    assert [got[i].reject_reason for i in range(7)] == ["empty url", "invalid url", "empty title", "bad form", None,
                                                       "invalid url", None]
    assert got[4].url == "example.com/a" and got[4].title == "A b" and got[4].url_norm == "http://example.com/a"
    assert got[4].link_id == 21850 and got[4].event_json == '{"ID":21850,"URL":"http://example.com/a","Title":"A b"}'
    assert got[6].url == "a" and got[0].url_norm is None and got[0].link_id is None


def test_vote_validation(spark):
    cases = [("id=42&how=up", ""), ("how=up", "id=%2B7"), ("id=-1", "id=5"), ("", ""), ("id=7.0", ""),
             ("id=+42", ""), ("id=%2042", ""), ("id=99999999999999999999", ""), ("how=up", "id=abc")]
    df = spark.createDataFrame([(i, f, q) for i, (f, q) in enumerate(cases)], "vote_id long, form string, query string")
    df = df.withColumn("received_at", F.current_timestamp())
    got = {r.vote_id: r for r in vote_intake(df).collect()}
    # In a form '+' is a space, so "id=+42" carries " 42" and is rejected; "%2B7" is "+7".
    assert [got[i].link_id for i in range(9)] == [42, 7, -1, None, None, None, None, None, None]
    assert got[3].id_text == "" and got[3].reject_reason == "invalid id" and got[0].reject_reason is None


def test_link_documents(spark):
    doc = ('{"Links": [{"ID": 3, "Rank": 0, "Points": 1, "URL": "u1", "Title": "t1"}, '
           '{"ID": 4, "Points": 5, "URL": "u2", "Title": "t2"}, 7, {"ID": 5, "URL": "u3"}]}')
    rows = [(1, "/", 200, doc), (2, "/", 500, doc), (3, "/post", 200, doc), (4, "/", 200, '{"links": [{"ID": 1}]}'),
            (5, "/", 200, "null"), (6, "/", 204, '{"Links": [{"id": 9, "points": 2}]}'), (7, "/", 200, '{"Links": [')]
    df = spark.createDataFrame(rows, "reply_id long, route string, status int, body string")
    got = [(r.reply_id, r.rank, r.link_id, r.points, r.url, r.title, r.points_label)
           for r in explode_links(df).orderBy("reply_id", "rank").collect()]
    assert got == [(1, 1, 3, 1, "u1", "t1", "1 point"), (1, 2, 4, 5, "u2", "t2", "5 points"),
                   (1, 4, 5, 0, "u3", "", "0 points"), (6, 1, 0, 0, "", "", "0 points")]
