"""Access-log parsing: known lines, odd lines, aggregates and streaming restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martkit.operators import weblog as W

LINES = [
    # Log lines made up for the test (the first three follow known examples):
    # (message, ip, timestamp, method, path, status, tags)
    ("10.130.2.1,[02/Mar/2018:15:47:32,GET /showcode.php?id=309&nm=ham05 HTTP/1.1,200\r",
     "10.130.2.1", "2018-03-02T15:47:32", "GET", "/showcode.php?id=309&nm=ham05", 200, []),
    ("IP,Time,URL,Status\r", None, None, None, None, 0, ["_grokparsefailure", "_rubyexception"]),
    ("chmod:,cannot,'a.out':,No\r", None, None, None, None, 0, ["_grokparsefailure", "_rubyexception"]),
    ('10.1.2.3,[28/May/2024:23:33:47,"GET /s.php?q=gift,sale HTTP/1.1",304\r',
     "10.1.2.3", "2024-05-28T23:33:47", "GET", "/s.php?q=gift,sale", 304, []),
    ("fd3c:d08:b::5b38,[22/Feb/2024:09:41:31,HEAD / HTTP/2.0,302\r",
     "fd3c:d08:b::5b38", "2024-02-22T09:41:31", "HEAD", "/", 302, []),
    ("999.1.1.1,[03/Feb/2024:19:14:48,GET /x HTTP/1.0,200abc",
     None, "2024-02-03T19:14:48", "GET", "/x", 200, ["_grokparsefailure"]),
    ("10.0.0.1,[5/Sept/2024:19:14:48,GET /x HTTP/1.1,", "10.0.0.1", None, "GET", "/x", 0, ["_rubyexception"]),
    ("10.0.0.1,[07/May/2024:10:00:57\r", "10.0.0.1", "2024-05-07T10:00:57", None, None, None, ["_grokparsefailure"]),
    ("", None, None, None, None, None, ["_grokparsefailure", "_rubyexception"]),
    ("10.0.0.1,[28/feb/2024:13:10:35,GET /x HTTP/1.1,-,1476\r", "10.0.0.1", None, "GET", "/x", 0, ["_rubyexception"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([("f.log", i + 1, line[0]) for i, line in enumerate(LINES)], "src_file string, line_no long, message string")
    return {r["line_no"]: r for r in W.parse_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line(parsed, i):
    msg, ip, ts, method, path, status, tags = LINES[i]
    r = parsed[i + 1]
    assert r["message"] == msg
    assert (r["http_client_ip"], r["http_timestamp"], r["http_method"], r["http_request_path"]) == (ip, ts, method, path)
    assert r["http_status_code"] == status
    assert r["tags"] == tags


def test_calendar_check(spark):
    df = spark.createDataFrame(
        [("f", 1, "10.0.0.1,[31/Feb/2024:10:00:00,GET / HTTP/1.1,200"), ("f", 2, "10.0.0.1,[5/Feb/2024:10:00:00,GET / HTTP/1.1,200")],
        "src_file string, line_no long, message string",
    )
    got = {r["line_no"]: r for r in W.parse_lines(df).collect()}
    assert got[1]["event_time"] is None and got[1]["http_timestamp"] == "2024-02-31T10:00:00"
    assert got[2]["event_time"].day == 5 and got[2]["http_timestamp"] == "2024-02-5T10:00:00"


def test_parse_plan_has_no_python(spark, small_dir):
    from martkit.plans.weblog import parsed_events

    plan = parsed_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parse_keeps_every_line(spark, small_dir):
    from martkit.plans.weblog import parsed_events, weblog_lines

    assert parsed_events(spark, small_dir).count() == weblog_lines(spark, small_dir).count()


def test_status_histogram_matches_brute_force(spark, small_dir):
    from martkit.plans.weblog import parsed_events

    events = parsed_events(spark, small_dir).collect()
    expected = {}
    for e in events:
        if e["event_time"] is not None:
            key = (e["event_time"].date(), e["http_status_code"])
            expected[key] = expected.get(key, 0) + 1
    got = {(r["day"], r["http_status_code"]): r["requests"] for r in W.status_by_day(parsed_events(spark, small_dir)).collect()}
    assert got == expected
    top = W.top_status_by_day(parsed_events(spark, small_dir)).collect()
    totals = {}
    for (day, code), n in expected.items():
        if code is not None:
            totals[code] = totals.get(code, 0) + n
    best = sorted(totals, key=lambda c: (-totals[c], c))[:5]
    assert {r["http_status_code"] for r in top} == set(best)


def test_heavy_hitters_bounds(spark, small_dir):
    from martkit.plans.weblog import parsed_events

    events = parsed_events(spark, small_dir).where(F.col("http_client_ip").isNotNull())
    counts = {r[0]: r[1] for r in events.groupBy("http_client_ip").count().collect()}
    n = sum(counts.values())
    got = {r[0]: r[1] for r in W.approx_heavy_clients(parsed_events(spark, small_dir)).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * n
