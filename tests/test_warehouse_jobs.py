"""Warehouse jobs: reruns add nothing, incremental runs equal one load, restarts resume."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from martkit.operators import vault as V
from martkit.operators.vault_checks import first_loaded, repeated_hashes, repeated_keys
from martkit.plans import retail as R

from .helpers import rows

T1 = datetime(2024, 7, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 7, 2, tzinfo=timezone.utc)


def vault_rows(spark, root, table):
    return rows(spark.read.parquet(f"{root}/{table}").drop("loaded_at").collect())


def test_rerun_adds_nothing(spark, small_dir, tmp_path):
    raw = R.retail_rows(spark, small_dir)
    root = str(tmp_path / "wh")
    first = dict(R.warehouse_load(spark, raw, root, T1).collect())
    second = dict(R.warehouse_load(spark, raw, root, T2).collect())
    for table in R.VAULT_TABLES:
        assert second[table] == 0, table
    assert second["staging"] == first["staging"] and second["quarantine"] == first["quarantine"]
    assert first["hub_transaction"] == first["sat_transaction"] == first["link_sales"]
    # Stored rows keep the first load time: nothing is ever updated.
    assert spark.read.parquet(f"{root}/hub_location").where(F.col("loaded_at") != F.lit(T1)).count() == 0


@pytest.fixture(scope="module")
def three_files(spark, small_dir):
    """The export as three files by line number, landing in order (made up for the test)."""
    raw = R.retail_rows(spark, small_dir)
    return raw.withColumn("src_file", F.concat(F.lit("part"), (F.col("line_no") % 3).cast("string"))).withColumn(
        "exported_at", F.col("exported_at") + F.expr("make_interval(0, 0, 0, 0, 0, 0, line_no % 3)")
    )


@pytest.fixture(scope="module")
def unbroken(spark, three_files, tmp_path_factory):
    """Folder and log of an incremental load that ran without a stop."""
    root = str(tmp_path_factory.mktemp("unbroken"))
    return root, rows(R.incremental_load(spark, three_files, root).collect())


SCHEMAS = {f"hub_{e.name}": V.hub_schema(e) for e in V.ENTITIES} | {f"sat_{e.name}": V.satellite_schema(e) for e in V.ENTITIES}
SCHEMAS["link_sales"] = V.link_schema()


def loaded_rows(spark, root, table):
    return rows(R.loaded_table(spark, R.WarehouseLayout(root), table, SCHEMAS[table]).drop("loaded_at").collect())


def test_incremental_equals_one_load(spark, three_files, unbroken, tmp_path):
    full_root, (inc_root, log) = str(tmp_path / "full"), unbroken
    R.warehouse_load(spark, three_files, full_root, T1)
    assert len(log) == 3 * (2 + len(R.VAULT_TABLES)) and {r[0] for r in log} == {"part0", "part1", "part2"}
    for table in R.VAULT_TABLES:
        stored = loaded_rows(spark, inc_root, table)
        assert stored == vault_rows(spark, full_root, table), table
        assert len(stored) == sum(r[2] for r in log if r[1] == table), table
    assert rows(R.incremental_load(spark, three_files, inc_root).collect()) == log


def test_a_file_takes_no_spark_jobs_of_its_own(spark, three_files, tmp_path):
    newest = []

    def note(src_file, table):
        newest.append(max(spark.sparkContext.statusTracker().getJobIdsForGroup()))

    R.incremental_load(spark, three_files, str(tmp_path), note)
    # The tracker may lag behind by a few jobs; one for each table of a file would be many more.
    assert len(newest) == 3 * (2 + len(R.VAULT_TABLES)) and newest[-1] - newest[0] < 10


@pytest.mark.parametrize("src_file, table", [("part0", "staging"), ("part1", "hub_location"), ("part1", "quarantine"), ("part2", "link_sales")])
def test_restart_after_a_stop_equals_an_unbroken_load(spark, three_files, unbroken, tmp_path, src_file, table):
    root = str(tmp_path)

    def stop(*written):
        if written == (src_file, table):
            raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        R.incremental_load(spark, three_files, root, stop)
    # What a write leaves that ended before its log entry: rows that must not count.
    spark.read.parquet(f"{unbroken[0]}/hub_segment").drop("part").write.parquet(f"{root}/hub_segment/part=unlogged")
    finished = R.loaded_table(spark, R.WarehouseLayout(root), "link_sales", V.link_schema())
    before = set() if finished is None else {r["loaded_at"] for r in finished.collect()}
    assert rows(R.incremental_load(spark, three_files, root).collect()) == unbroken[1]
    for name in R.VAULT_TABLES:
        assert loaded_rows(spark, root, name) == loaded_rows(spark, unbroken[0], name), name
    assert before <= {r["loaded_at"] for r in R.loaded_table(spark, R.WarehouseLayout(root), "link_sales", V.link_schema()).collect()}


def test_restart_appends_only_what_the_log_lacks(spark, three_files, tmp_path):
    before, after = [], []

    def stop(*written):
        before.append(written)
        if written == ("part1", "quarantine"):
            raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        R.incremental_load(spark, three_files, str(tmp_path), stop)
    log = R.incremental_load(spark, three_files, str(tmp_path), lambda *written: after.append(written))
    assert ("part1", "quarantine") in before and ("part1", "link_sales") in after
    assert sorted(before + after) == sorted((r["src_file"], r["table_name"]) for r in log.collect())


def _stop_after(*last):
    def stop(*written):
        if written == last:
            raise RuntimeError("stopped by the test")

    return stop


def test_restart_takes_up_the_prepared_files(spark, three_files, unbroken, tmp_path, monkeypatch):
    prepared, prepare = [], R._PreparedFiles.prepare
    monkeypatch.setattr(R._PreparedFiles, "prepare", lambda self, *args: (prepared.append(self.batch), prepare(self, *args)))
    for last in (("part0", "hub_product"), ("part1", "sat_location")):
        with pytest.raises(RuntimeError, match="stopped by the test"):
            R.incremental_load(spark, three_files, str(tmp_path), _stop_after(*last))
    assert rows(R.incremental_load(spark, three_files, str(tmp_path)).collect()) == unbroken[1]
    assert len(prepared) == 1


def test_restart_finishes_a_table_that_was_moved_but_not_logged(spark, three_files, unbroken, tmp_path, monkeypatch):
    append = R.append_row

    def broken(session, path, row):
        if path.endswith("table_name=sat_transaction"):
            raise OSError("broken by the test")
        append(session, path, row)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="broken by the test"):
        patched.setattr(R, "append_row", broken)
        R.incremental_load(spark, three_files, str(tmp_path))
    assert rows(R.incremental_load(spark, three_files, str(tmp_path)).collect()) == unbroken[1]
    assert loaded_rows(spark, str(tmp_path), "sat_transaction") == loaded_rows(spark, unbroken[0], "sat_transaction")


def test_restart_sees_files_that_were_added_or_changed(spark, three_files, unbroken, tmp_path):
    # The last file is missing at first, and the second one has another profit in every row (made up for the test).
    early = three_files.where("src_file <> 'part2'").withColumn("profit", F.when(F.col("src_file") == "part1", "7").otherwise(F.col("profit")))
    with pytest.raises(RuntimeError, match="stopped by the test"):
        R.incremental_load(spark, early, str(tmp_path), _stop_after("part0", "hub_product"))
    R.incremental_load(spark, three_files, str(tmp_path))
    for name in R.VAULT_TABLES:
        assert loaded_rows(spark, str(tmp_path), name) == loaded_rows(spark, unbroken[0], name), name


def test_repair_removes_keys_stored_twice(spark, three_files, tmp_path):
    root, again = str(tmp_path / "wh"), str(tmp_path / "again")
    R.warehouse_load(spark, three_files, root, T1)
    expected = {t: vault_rows(spark, root, t) for t in R.VAULT_TABLES}
    layout = R.WarehouseLayout(again)
    later = R.staged(three_files.where("src_file = 'part2'").withColumn("profit", F.lit("7")), T2)
    added = R.load_vault(spark, layout, later, T2)
    for table in ("hub_product", "sat_transaction", "link_sales"):
        spark.read.parquet(f"{again}/{table}").write.mode("append").parquet(f"{root}/{table}")
    report = {(r["table_name"], r["key_column"]): r for r in R.repair_vault(spark, root).collect()}
    assert len(report) == 5 * 2 + 5 + 1
    for (table, _), r in report.items():
        repeated = added[table] if table in ("hub_product", "sat_transaction", "link_sales") else 0
        assert (r["rows_found"], r["repeated_keys"], r["rows_left"]) == (len(expected[table]) + repeated, repeated, len(expected[table])), table
        assert (r["conflicting_keys"] > 0) == (table == "sat_transaction")
        assert vault_rows(spark, root, table) == expected[table], table
    assert {r["repeated_keys"] for r in R.repair_vault(spark, root).collect()} == {0}


def test_vault_queries_store_and_rerun_adds_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    for query in (R.hub_location_query, R.sat_product_query, R.link_sales_query, R.region_category_query):
        first = rows(query(spark, small_dir, root).collect())
        assert first and rows(query(spark, small_dir, root).collect()) == first, query.__name__


def test_first_failure_stops_the_other_writes(spark, tmp_path):
    slow = spark.range(0, 10**13, 1, 2).groupBy((F.col("id") % 7).alias("k")).count()
    broken = spark.range(1).selectExpr("raise_error('broken on purpose') as x")
    with pytest.raises(Exception, match="broken on purpose"):
        R._concurrent_writes(R.WarehouseLayout(str(tmp_path)), {"slow": slow, "broken": broken}, "append")


def test_rows_with_unique_keys_are_not_regrouped(spark):
    schema = "k string, v int, loaded_at timestamp"
    table = spark.createDataFrame([("a", 1, T2), ("a", 2, T1), ("b", 3, T1), ("c", 4, T1), ("c", 4, T2)], schema)
    hashes = repeated_hashes(table, "k")
    assert hashes.count() == 2
    assert tuple(repeated_keys(table, "k", hashes).first()) == (2, 1)
    assert rows(first_loaded(table, "k", hashes).select("k", "v").collect()) == [("a", 2), ("b", 3), ("c", 4)]
