"""Withdrawing an export file leaves what a load of the other files gives."""

from datetime import datetime, timezone

import pytest

from martkit.operators import staging as S
from martkit.operators import vault as V
from martkit.plans import retail as R
from martkit.sources import tables

from .helpers import rows

T1 = datetime(2024, 7, 1, tzinfo=timezone.utc)
TABLES = R.VAULT_TABLES + R.MART_TABLES

# Export rows made up for the test: files share keys, disagree on values, and 'early' alone has some.
# The categories 'a|b' + 'c' and 'a' + 'b|c' have one business key, but two hashes.
EXPORT = [
    # file, ship mode, city, region, category, sub-category, profit
    ("early", "Air", "Ulm", "North", "a|b", "c", "1"),
    ("early", "Air", "Ulm", "North", "x", "y", "2"),
    ("early", "Sea", "Bonn", "West", "x", "y", "3"),
    ("early", "Air", "Kiel", "North", "p", "q", "not a number"),
    ("middle", "Air", "Ulm", "South", "a", "b|c", "4"),
    ("middle", "Air", "Ulm", "South", "x", "y", "5"),
    ("late", "Rail", "Ulm", "East", "x", "y", "6"),
    ("late", "Rail", "Ulm", "East", "a|b", "c", "7"),
    ("late", "Rail", "Ulm", "East", "a|b", "c", "7"),
]


@pytest.fixture(scope="module")
def export(spark):
    hours = {"early": 1, "middle": 2, "late": 3}
    data = [
        (datetime(2024, 6, 1, hours[f]), f, n, mode, "Home", "Land", city, "State", "1", region, cat, sub, "10", "1", "0", profit)
        for n, (f, mode, city, region, cat, sub, profit) in enumerate(EXPORT)
    ]
    text = ("ship_mode", "segment", "country", "city", "state", "postal_code", "region", "category", "sub_category", "sales", "quantity", "discount", "profit")
    return spark.createDataFrame(data, "exported_at timestamp_ntz, src_file string, line_no long, " + ", ".join(f"{c} string" for c in text))


def stored(spark, root):
    return {t: rows(spark.read.parquet(f"{root}/{t}").drop("loaded_at").collect()) for t in TABLES}


def loaded(spark, export, root):
    R.warehouse_load(spark, export, root, T1)
    return stored(spark, root)


@pytest.fixture(scope="module")
def without_early(spark, export, tmp_path_factory):
    return loaded(spark, export.where("src_file <> 'early'"), str(tmp_path_factory.mktemp("others")))


def test_equals_a_load_without_the_file(spark, export, without_early, tmp_path):
    before = loaded(spark, export, str(tmp_path / "all"))
    expected = without_early
    report = {r["table_name"]: r for r in R.withdraw_file(spark, export, str(tmp_path / "all"), "early").collect()}
    assert report.keys() == set(TABLES)
    assert stored(spark, str(tmp_path / "all")) == expected
    for table, r in report.items():
        width = len(R.MART_KEYS.get(table, [0]))
        # Hubs are keyed on their second column.
        at = slice(1, 2) if table.startswith("hub_") else slice(0, width)
        old, new = ({row[at]: row for row in side[table]} for side in (before, expected))
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert tuple(r)[1:] == (len(old), len(old.keys() - new.keys()), changed, len(new)), table
    again = R.withdraw_file(spark, export, str(tmp_path / "all"), "early").collect()
    assert all(r["rows_removed"] == r["rows_changed"] == 0 for r in again)
    assert stored(spark, str(tmp_path / "all")) == expected


def test_goes_on_after_a_stop(spark, export, without_early, tmp_path, monkeypatch):
    root = str(tmp_path / "all")
    loaded(spark, export, root)

    def stop(df, path):
        old = tables.replace_table(df, path)
        if path.endswith("hub_product"):
            # As a stop between the two renames leaves it.
            (tmp_path / "all/hub_product").rename(old.removeprefix("file:").replace(".old-", ".new-"))
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped by the test"):
        patched.setattr(R, "replace_table", stop)
        R.withdraw_file(spark, export, root, "early")
    assert not (tmp_path / "all/hub_product").exists()
    R.withdraw_file(spark, export, root, "early")
    assert stored(spark, root) == without_early


@pytest.mark.parametrize("src_file", ["middle", "late"])
def test_a_file_that_did_not_arrive_first(spark, export, tmp_path, src_file):
    expected = loaded(spark, export.where(f"src_file <> '{src_file}'"), str(tmp_path / "others"))
    loaded(spark, export, str(tmp_path / "all"))
    R.withdraw_file(spark, export, str(tmp_path / "all"), src_file)
    assert stored(spark, str(tmp_path / "all")) == expected


def test_all_rows_are_read_only_to_find_the_few_that_matter(spark, export, tmp_path, monkeypatch):
    loaded(spark, export, str(tmp_path))
    readers, work_table = [], R._work_table

    def noted(df, name):
        if any("/staged-rows-" in file for file in df.inputFiles()):
            readers.append(name)
        return work_table(df, name)

    monkeypatch.setattr(R, "_work_table", noted)
    R.withdraw_file(spark, export, str(tmp_path), "early")
    assert sorted(readers) == ["earliest-lists", "earliest-locations", "related-sales", "withdrawn-rows"]


def test_the_only_file(spark, export, tmp_path):
    only = export.where("src_file = 'early'")
    loaded(spark, only, str(tmp_path))
    report = R.withdraw_file(spark, only, str(tmp_path), "early").collect()
    assert all(r["rows_after"] == 0 and r["rows_removed"] == r["rows_before"] > 0 for r in report)
    assert not any(stored(spark, str(tmp_path)).values())


def test_first_sales_give_the_tables_of_all_rows(spark, export):
    staged = S.staged_in_arrival_order(S.with_reasons(export), T1)
    every, firsts = V.keyed_full(staged), V.keyed_full(V.first_sales(staged, "arrival"))
    assert firsts.count() == 6 < every.count() and firsts.where("not plain").count() == 3
    tables = []
    for keyed in (every, firsts):
        hubs = {e.name: V.hub_rows(keyed, e, T1, order="arrival") for e in V.ENTITIES}
        satellites = [V.satellite_rows(keyed, e, T1, order="arrival") for e in V.ENTITIES]
        tables.append([rows(t.collect()) for t in (*hubs.values(), *satellites, V.link_rows(keyed, hubs, T1, order="arrival"))])
    assert tables[0] == tables[1]
