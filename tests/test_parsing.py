"""Access-line and logfmt parsing on hand-written lines (made up for the test)."""

from pyspark.sql import functions as F

from streamtally.functions.logs import access_fields, logfmt_map


def _access(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    return [r.asDict() for r in df.select("i", *access_fields(F.col("line"))).orderBy("i").collect()]


def test_access_lines(spark):
    rows = _access(spark, [
        "2024-01-01T00:00:07.179575+00:00 level=info method=GET url=/ status=500 duration=65ms",
        "2024-01-01T00:00:09+00:00 level=info method=POST url=/ status=200 duration=0ms\r",
        "junk", "",
        "2024-01-01T00:00:09+00:00 level=info method=GET url=/ status=2000 duration=5ms",
        "2024-01-01T00:00:09+00:00 level=info method=GET url=/ status=200 duration=99999999999999999999ms",
        "2024-01-01T00:00:09+00:00  level=info method=GET url=/ status=200 duration=5ms",
        "2024-01-01T00:00:09 level=info method=GET url=/ status=200 duration=5ms",
    ])
    assert rows[0]["ok"] and rows[0]["status"] == 500 and rows[0]["duration_ms"] == 65 and rows[0]["url"] == "/"
    assert rows[0]["ts"] is not None and rows[0]["level"] == "info"
    assert rows[1]["ok"] and rows[1]["method"] == "POST" and rows[1]["duration_ms"] == 0
    for i in (2, 3, 4, 6):
        assert rows[i]["ok"] is False and rows[i]["ts"] is None and rows[i]["status"] is None
    assert rows[5]["ok"] and rows[5]["duration_ms"] is None
    assert rows[7]["ok"] and rows[7]["ts"] is None


def _fields(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    return [r.m for r in df.select("i", logfmt_map(F.col("line")).alias("m")).orderBy("i").collect()]


def test_logfmt(spark):
    got = _fields(spark, [
        "level=info database(s)=1",
        'level=error msg="empty url"',
        'level=error msg="invalid id" err="a \\"b\\" c=d" e=',
        "a=1 b=2 a=3",
        'msg="unterminated value here',
        "",
        "no pairs at all",
    ])
    assert got[0] == {"level": "info", "database(s)": "1"}
    assert got[1] == {"level": "error", "msg": "empty url"}
    assert got[2] == {"level": "error", "msg": "invalid id", "err": 'a "b" c=d', "e": ""}
    assert got[3] == {"a": "3", "b": "2"}
    assert got[4] == {"msg": '"unterminated'}
    assert got[5] == {} and got[6] == {}
