"""Routing, slot bundles, merge-step bins, the archive writer and the streaming archive."""

import os
import random
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from martkit.operators import messages as MS
from martkit.plans.messages import write_archive
from martkit.streaming import messages as MST

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
SCHEMA = "msg_id long, arrived_at timestamp, sender string, body string"


def make_messages(n=3000, seed=7):
    """Bursts, gaps, equal times and skewed clocks; bodies made up for the test."""
    rng = random.Random(seed)
    out, t = [], T0
    for i in range(1, n + 1):
        step = rng.choice([0, 0, 0.01, 0.2, 1, 30, 95, 400])
        t = t + timedelta(seconds=step)
        skew = timedelta(seconds=-rng.choice([0, 0, 0, 5])) if i % 17 == 0 else timedelta(0)
        body = rng.choice(["ERROR disk full", "ok", "pupupu -- ERROR", "error lower", "", "ОШИБКА", "multi\nline", "ERRORS"])
        out.append((i, t + skew, "s1", body))
    return out


@pytest.fixture(scope="module")
def msgs(spark):
    return spark.createDataFrame(make_messages(), SCHEMA)


def test_routes(spark):
    df = spark.createDataFrame(
        [(1, T0, "a", "ERROR someRandomText"), (2, T0, "a", "ololo"), (3, T0, "a", "pupupu -- ERROR"),
         (4, T0, "a", "error"), (5, T0, "a", ""), (6, T0, "a", "xERRORSx")], SCHEMA)
    got = {r["msg_id"]: r["route"] for r in MS.route(df).collect()}
    assert got == {1: "errortext", 2: "unmatched", 3: "errortext", 4: "unmatched", 5: "unmatched", 6: "errortext"}


def brute_bins(rows, max_entries, max_age):
    bins = {}
    for route in {r[4] for r in rows}:
        seq = sorted((r for r in rows if r[4] == route), key=lambda r: (r[1], r[0]))
        i, out = 0, []
        while i < len(seq):
            j = i + 1
            while j < len(seq) and j - i < max_entries and seq[j][1] < seq[i][1] + timedelta(seconds=max_age):
                j += 1
            out.append((seq[i][1], j - i, seq[i][0], seq[j - 1][0]))
            i = j
        bins[route] = out
    return bins


@pytest.mark.parametrize("limits", [(500, 90, 50_000), (7, 90, 37), (50, 3, 60), (7, 90, 7)])
def test_bins_from_first_match_sequential_scan(spark, msgs, limits):
    max_entries, max_age, chunk = limits
    routed = MS.route(msgs)
    rows = [(r["msg_id"], r["arrived_at"], None, None, r["route"]) for r in routed.collect()]
    expected = brute_bins(rows, max_entries, max_age)
    got = MS.bins_from_first(routed, max_entries, max_age, chunk=chunk).orderBy("route", "bin_no").collect()
    for route, bins in expected.items():
        mine = [(r["opened_at"], r["entries"], r["first_msg_id"], r["last_msg_id"]) for r in got if r["route"] == route]
        assert [r["bin_no"] for r in got if r["route"] == route] == list(range(1, len(bins) + 1))
        assert [(a.replace(tzinfo=None), b, c, d) for a, b, c, d in mine] == [
            (a.astimezone(timezone.utc).replace(tzinfo=None), b, c, d) for a, b, c, d in bins
        ]


def test_slot_bundles_laws(spark, msgs):
    routed = MS.route(msgs)
    bundles = MS.slot_bundles(routed, max_entries=7).collect()
    by_id = {r["msg_id"]: r for r in routed.collect()}
    assert sum(b["entries"] for b in bundles) == len(by_id)
    for b in bundles:
        assert 1 <= b["entries"] <= 7
        parts = b["content"].split("\n")
        assert b["content"].count("\n") >= b["entries"] - 1
        first, last = by_id[b["first_msg_id"]], by_id[b["last_msg_id"]]
        assert first["route"] == last["route"] == b["route"]
        assert parts[0] == first["body"].split("\n")[0]


def test_archive_objects(spark, msgs, tmp_path):
    bundles = MS.slot_bundles(MS.route(msgs))
    manifest = write_archive(bundles, str(tmp_path / "archive"), MS.route_names()).collect()
    contents = {(b["route"], b["slot_start"], b["bundle_no"]): b["content"] for b in bundles.collect()}
    assert len(manifest) == len(contents)
    assert len({m["object_key"] for m in manifest}) == len(manifest)
    for m in manifest[:50]:
        assert m["object_key"].startswith(m["route"] + "/") and m["object_key"].endswith(".txt")
        with open(tmp_path / "archive" / m["object_key"], encoding="utf-8", newline="") as fh:
            assert fh.read() == contents[(m["route"], m["slot_start"], m["bundle_no"])] + "\n"


def test_archive_stores_one_file_per_bundle_in_day_folders(spark, msgs, tmp_path):
    bundles = MS.slot_bundles(MS.route(msgs))
    manifest = write_archive(bundles, str(tmp_path), MS.route_names()).collect()
    stored = [p for r in MS.route_names() for p in (tmp_path / r).rglob("*")]
    assert sorted(str(p.relative_to(tmp_path)) for p in stored if p.is_file()) == sorted(m["object_key"] for m in manifest)
    days = {os.path.dirname(m["object_key"]) for m in manifest}
    assert sorted(str(p.relative_to(tmp_path)) for p in stored if p.is_dir()) == sorted(days)


def check_stream_laws(bundles, routed_rows, max_entries):
    seen = [i for b in bundles for i in b["msg_ids"]]
    assert sorted(seen) == sorted(r["msg_id"] for r in routed_rows)
    by_id = {r["msg_id"]: r for r in routed_rows}
    per_route = {}
    for b in bundles:
        assert 1 <= b["entries"] == len(b["msg_ids"]) <= max_entries
        assert {by_id[i]["route"] for i in b["msg_ids"]} == {b["route"]}
        keys = [(by_id[i]["arrived_at"], i) for i in b["msg_ids"]]
        assert keys == sorted(keys)
        assert b["content"] == "\n".join(by_id[i]["body"] for i in b["msg_ids"])
        per_route.setdefault(b["route"], []).append(b["bundle_no"])
    for nos in per_route.values():
        assert len(set(nos)) == len(nos)


def wait_for(spark, sink, expected, query, limit=90):
    start = time.monotonic()
    while time.monotonic() - start < limit:
        time.sleep(1)
        assert query.exception() is None
        if MST.bundled_messages(spark, sink) >= expected:
            return
    raise AssertionError("bundles did not close in time")


def test_stream_archive_restart_with_open_bins(spark, msgs):
    base = tempfile.mkdtemp(prefix="archive-stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    land, sink, ck = (os.path.join(base, n) for n in ("landing", "bundles", "ck"))
    first, second = msgs.where(F.col("msg_id") <= 200), msgs.where((F.col("msg_id") > 200) & (F.col("msg_id") <= 400))
    first.coalesce(1).write.parquet(os.path.join(land, "a"))
    # Long age limit: after the first batch the partial bins stay open in state.
    q = MST.start_archive_stream(MST.message_stream(spark, land + "/*"), sink, ck, max_entries=50, max_age_seconds=3600, every="1 second")
    try:
        # The first batch emits every full bin at once; stop once it is written.
        wait_for(spark, sink, 1, q)
    finally:
        q.stop()
    emitted = MST.bundled_messages(spark, sink)
    assert 0 < emitted < 200
    # Restart with a short age limit; the open bins resume and close.
    second.coalesce(1).write.parquet(os.path.join(land, "b"))
    q = MST.start_archive_stream(MST.message_stream(spark, land + "/*"), sink, ck, max_entries=50, max_age_seconds=2, every="1 second")
    try:
        wait_for(spark, sink, 400, q)
    finally:
        q.stop()
    routed_rows = MS.route(msgs.where(F.col("msg_id") <= 400)).collect()
    check_stream_laws(MST.read_bundles(spark, sink).collect(), routed_rows, 50)


def test_digest_keeps_words_without_digits(spark):
    # Bodies made up for the test.
    bodies = ["ERROR a1 b", "ERROR 22 b", "ERROR é1x,c\n9", "ERROR abc", "ERROR abc"]
    sent = spark.createDataFrame([(b, f"s{i}", i) for i, b in enumerate(bodies)], "body string, sender string, arrived_at int")
    got = {r["pattern"]: (r["messages"], r["senders"]) for r in MS.digest(sent).collect()}
    assert got == {"ERROR # b": (2, 2), "ERROR é#,c\n#": (1, 1), "ERROR abc": (2, 2)}
