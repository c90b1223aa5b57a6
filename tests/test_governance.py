"""Access decisions, governed reads and text tables over folders."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from martkit.operators import governance as G
from martkit.sources.text_tables import append_text_rows, define_text_table, read_text_table

T = datetime(2024, 3, 1, tzinfo=timezone.utc)
POLICY_SCHEMA = "policy_id long, policy_name string, user_name string, table_name string, privilege string, excluded_columns array<string>, is_enabled boolean"
POLICIES = [
    (1, "staff_all", "u_hr", "staff", "select", [], True),
    (2, "staff_masked", "u_analyst1", "staff", "select", ["ssn", "location"], True),
    (3, "old_global", "*", "*", "select", [], False),
    (4, "marts", "*", "MART_REGION_CATEGORY", "SELECT", [], True),
    (5, "staff_masked_2", "u_analyst1", "staff", "select", ["ssn"], True),
]
# Requests made up for the test: (id, user, table, privilege, columns, expected decision, policy).
REQUESTS = [
    (1, "u_hr", "staff", "select", ["*"], "allow", 1),
    (2, "u_analyst1", "staff", "select", ["name"], "allow", 2),
    (3, "u_analyst1", "staff", "select", ["*"], "deny", None),
    (4, "u_analyst1", "staff", "select", ["name", "SSN"], "deny", None),
    (5, "u_analyst1", "staff", "select", ["location", None], "allow", 5),
    (6, "U_ANALYST1", "staff", "select", ["name"], "deny", None),
    (7, "u_analyst1 ", "staff", "select", ["name"], "deny", None),
    (8, "anyone", "mart_region_category", "Select", ["region"], "allow", 4),
    (9, "u_hr", "staff", "drop", ["name"], "deny", None),
    (10, "u_hr", "staff", "select", [], "deny", None),
    (11, "u_hr", "staff", "select", None, "deny", None),
    (12, "u_hr", "STAFF", "SELECT", ["name", "name"], "allow", 1),
    (13, "u_hr", "staff", "select", [None], "deny", None),
]


@pytest.fixture(scope="module")
def policies(spark):
    return spark.createDataFrame(POLICIES, POLICY_SCHEMA)


def test_decisions(spark, policies):
    req = spark.createDataFrame([(r[0], T, r[1], r[2], r[3], r[4]) for r in REQUESTS], G.REQUEST_SCHEMA)
    got = {r["request_id"]: (r["decision"], r["policy_id"]) for r in G.decide(req, policies).collect()}
    assert got == {r[0]: (r[5], r[6]) for r in REQUESTS}


def test_staff_lines_split(spark):
    # Employee lines made up for the test.
    lines = spark.createDataFrame(
        [("f", 1, "001-002-003,James,Paris"), ("f", 2, ""), ("f", 3, '004-005-006,"Smith, Jo",Rome\r'),
         ("f", 4, "007,Ann"), ("f", 5, " 008 ,Bob ,Oslo,extra")],
        "src_file string, line_no long, line string",
    )
    got = {r["line_no"]: (r["ssn"], r["name"], r["location"]) for r in G.staff_rows(lines).collect()}
    assert got[1] == ("001-002-003", "James", "Paris")
    assert got[2] == ("", None, None)
    assert got[3] == ("004-005-006", '"Smith', ' Jo"')
    assert got[4] == ("007", "Ann", None)
    assert got[5] == (" 008 ", "Bob ", "Oslo")


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame(
        [("1", "James", "Paris"), ("2", "Christian", "Rome"), ("3", "George", "Oslo")], "ssn string, name string, location string"
    )


def test_governed_select(spark, policies, staff):
    got = G.governed_select(spark, staff, "staff", policies, "u_analyst1", ["name"])
    assert [r["name"] for r in got.collect()] == ["James", "Christian", "George"]
    assert got.columns == ["name"]
    with pytest.raises(Exception):
        got.where(F.col("ssn") == "1").collect()
    with pytest.raises(Exception):
        got.orderBy("location").collect()


@pytest.mark.parametrize("user, cols", [("u_analyst1", ["*"]), ("nobody", ["name"]), ("u_analyst1", ["SSN"])])
def test_governed_select_denied(spark, policies, staff, user, cols):
    with pytest.raises(G.AccessDenied) as err:
        G.governed_select(spark, staff, "staff", policies, user, cols)
    assert user in str(err.value) and "select" in str(err.value) and "staff" in str(err.value)


def test_text_table_sees_added_files(spark, tmp_path):
    folder = tmp_path / "employee"
    folder.mkdir()
    (folder / "part1.txt").write_text("111-111-111,James,Paris\r\n222-222-222,Christian,Rome", encoding="utf-8")
    table = define_text_table(spark, "staff_test", str(folder), ["ssn", "name", "location"])
    assert table.count() == 2
    assert {r["location"] for r in table.collect()} == {"Paris\r", "Rome"}
    append_text_rows(spark.createDataFrame([("333-333-333", "George", "Oslo")], "ssn string, name string, location string"), str(folder))
    assert sorted(r["name"] for r in read_text_table(spark, "staff_test").collect()) == ["Christian", "George", "James"]
