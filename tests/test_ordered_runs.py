"""Visits and outages equal a sequential scan, also over day and hour borders."""

import random
from collections import Counter
from datetime import datetime, timedelta
from martkit.operators.weblog import page_flow, sessions

START = datetime(2024, 3, 1, 22)


def test_sessions(spark):
    rng = random.Random(1)
    # Lines made up for the test: one client sends a third of them, some gaps are exactly half an hour.
    lines = []
    for client, count in (("10.0.0.1", 700), ("10.0.0.2", 900), ("::1", 500)):
        at = START
        for _ in range(count):
            at += timedelta(seconds=rng.choice([0, 1, 60, 1800, 1801, 4000]))
            lines.append((client, at, rng.choice([None, 0, 200, 400, 503])))
    lines += [(None, START, 500), ("10.0.0.3", None, 500), ("10.0.0.3", START, 404)]
    expected = []
    for client, at, status in sorted((x for x in lines if x[0] and x[1]), key=lambda x: x[:2]):
        error = int((status or 0) >= 400)
        last = expected[-1] if expected else None
        if last and last[0] == client and at - last[2] <= timedelta(minutes=30):
            last[2:] = [at, last[3] + 1, last[4] + error]
        else:
            expected.append([client, at, at, 1, error])
    rng.shuffle(lines)
    events = spark.createDataFrame(lines, "http_client_ip string, event_time timestamp_ntz, http_status_code int").repartition(5)
    got = sessions(events)
    assert got.columns == ["http_client_ip", "session_start", "session_end", "requests", "errors"]
    assert sorted(map(list, got.collect())) == expected


def test_page_flow(spark):
    rng = random.Random(3)
    # Lines made up for the test: visits over several hours, pauses without a page, lines of the same second.
    lines = []
    for client, count in (("10.0.0.1", 900), ("10.0.0.2", 300), ("::1", 1)):
        at = START
        for _ in range(count):
            at += timedelta(seconds=rng.choice([0, 1, 600, 1500, 1800, 1801, 9000]))
            lines.append((client, at, rng.choice("ab"), len(lines), rng.choice([None, None, "", "/a", "/a?x=1", "/A", "/b?y?z"])))
    lines += [(None, START, "a", -1, "/a"), ("10.0.0.1", None, "a", -2, "/a"), ("10.0.0.3", START, "a", -3, None)]
    visits, last = [], None
    for line in sorted(x for x in lines if x[0] and x[1]):
        if not last or last[0] != line[0] or line[1] - last[1] > timedelta(minutes=30):
            visits.append([])
        if line[4] is not None:
            visits[-1].append(line[4].split("?")[0])
        last = line
    steps, seen = Counter(), Counter()
    for pages in filter(None, visits):
        made = list(zip([None, *pages], [*pages, None]))
        steps.update(made)
        seen.update(set(made))
    rng.shuffle(lines)
    schema = "http_client_ip string, event_time timestamp_ntz, src_file string, line_no long, http_request_path string"
    got = page_flow(spark.createDataFrame(lines, schema).repartition(5))
    assert got.columns == ["from_page", "to_page", "steps", "visits"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == {k: (n, seen[k]) for k, n in steps.items()}
    assert page_flow(spark.createDataFrame([], schema)).collect() == []
