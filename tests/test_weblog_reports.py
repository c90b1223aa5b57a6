"""Reports and stores of web-log events against counts made in Python from the parsed lines."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from martkit.operators.weblog import derive_or_tag
from martkit.plans import retail, weblog

from .helpers import rows


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return weblog.parsed_events(spark, small_dir).collect()


def test_top_clients(spark, small_dir, events):
    counts = Counter(e["http_client_ip"] for e in events if e["http_client_ip"])
    expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert [tuple(r) for r in weblog.top_clients_query(spark, small_dir).collect()] == expected


def test_hourly_error_rate(spark, small_dir, events):
    requests, errors = Counter(), Counter()
    for e in events:
        if e["event_time"]:
            hour = e["event_time"].replace(minute=0, second=0)
            requests[hour] += 1
            errors[hour] += (e["http_status_code"] or 0) >= 400
    expected = [(h, n, errors[h], errors[h] * 100 / n) for h, n in requests.items()]
    assert rows(weblog.hourly_error_rate_query(spark, small_dir).collect()) == rows(expected)


def test_item_requests(spark, small_dir, events):
    requests, errors = Counter(), Counter()
    for e in events:
        page, _, query = (e["http_request_path"] or "").partition("?")
        if page == "/item.php":
            ids = [p[3:] for p in query.split("&") if p.startswith("id=")]
            item = int(ids[0]) if ids and ids[0].isdigit() else None
            requests[item] += 1
            errors[item] += (e["http_status_code"] or 0) >= 400
    assert None in requests and len(requests) > 10
    assert rows(weblog.item_requests_query(spark, small_dir).collect()) == rows([(k, n, errors[k]) for k, n in requests.items()])


def test_underivable_fields_are_tagged(spark):
    # Events made up for the test.
    data = [(1, "7", ["old"]), (2, "x", ["old"]), (3, None, None), (4, "x", ["bad"]), (-1, "x", [])]
    events = spark.createDataFrame(data, "n int, text string, tags array<string>")
    got = derive_or_tag(events, "number", F.col("text").try_cast("int"), "bad", F.col("n") > 0).orderBy("n").collect()
    assert [(r["number"], r["tags"]) for r in got] == [(None, []), (7, ["old"]), (None, ["old", "bad"]), (None, ["bad"]), (None, ["bad"])]


def test_status_bands(spark, small_dir, events):
    counts = Counter()
    for e in events:
        if e["event_time"]:
            status = e["http_status_code"]
            counts[e["event_time"].date(), None if status is None else status // 100 * 100] += 1
    assert rows(weblog.status_band_query(spark, small_dir).collect()) == rows([(*k, n) for k, n in counts.items()])


def test_daily_clients_estimate(spark, small_dir, events):
    exact = {}
    for e in events:
        if e["event_time"] and e["http_client_ip"]:
            exact.setdefault(e["event_time"].date(), set()).add(e["http_client_ip"])
    got = {r["day"]: r["clients_estimate"] for r in weblog.approx_daily_clients_query(spark, small_dir).collect()}
    assert got.keys() >= exact.keys()
    for day, clients in exact.items():
        assert abs(got[day] - len(clients)) <= max(1, 0.05 * len(clients))


def test_watermarked_counts_are_final_ones(spark, small_dir, events):
    counts = Counter((e["event_time"].date(), e["http_status_code"]) for e in events if e["event_time"])
    got = [tuple(r) for r in weblog.status_watermarked_query(spark, small_dir).collect()]
    assert got and len({r[:2] for r in got}) == len(got)
    assert all(n == counts[day, status] for day, status, n in got)


def test_ingest_stores_every_line(spark, small_dir, events):
    counts = Counter(e["event_time"] and e["event_time"].date() for e in events)
    assert {r["event_date"]: r["documents"] for r in weblog.ingest_query(spark, small_dir).collect()} == counts


def files_read(df):
    """Files that the scan of a collected query opened."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("numFiles"):
            return node.metrics().apply("numFiles").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    raise AssertionError("no scan found")


@pytest.fixture(scope="module")
def by_client(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-client")
    weblog.store_by_client(weblog.parsed_events(spark, small_dir), str(root))
    return root


@pytest.mark.parametrize("client", ["10.31.7.200", "10.99.99.99"])
def test_lookup_reads_few_files(spark, events, by_client, client):
    root = str(by_client)
    found = weblog.client_events(spark, root, client, date(2024, 3, 1), date(2024, 4, 1))
    expected = [e for e in events if e["http_client_ip"] == client and e["event_time"] and e["event_time"].date().timetuple()[:2] == (2024, 3)]
    assert rows(found.collect()) == rows(expected)
    assert bool(expected) == (client == "10.31.7.200")
    assert files_read(found) * 20 < len(list(by_client.glob("*/*/*.parquet")))


def test_transactions_estimate(spark, small_dir):
    exact = {}
    for r in retail.region_category_query(spark, small_dir).collect():
        exact[r["region"]] = exact.get(r["region"], 0) + r["transaction_count"]
    got = {r[0]: r[1] for r in retail.approx_transactions_query(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_stored_files_do_not_multiply_with_the_parsing_tasks(spark, small_dir, events, tmp_path):
    weblog.store_documents(weblog.parsed_events(spark, small_dir).repartition(16), str(tmp_path))
    folders = [f for f in tmp_path.glob("event_date=*/shard=*")]
    assert len(folders) == len(list(tmp_path.rglob("part-*")))
    stored = weblog.stored_partitions(spark, str(tmp_path)).collect()
    assert {r["event_date"]: r["documents"] for r in stored} == Counter(e["event_time"] and e["event_time"].date() for e in events)
