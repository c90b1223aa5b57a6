"""Staging rules, quarantine reasons and arrival-order ids on hand-built rows."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.operators import staging as S

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 2, 1, tzinfo=timezone.utc)
GOOD = ["Ground", "Household", "Norvania", "Torist", "Sten", "04410", "Coastal", "Garden", "Hoses", "21.57", "3", "0.2", "-21.8481"]


def row(file, line, exported, **changes):
    values = dict(zip([c.name for c in S.RETAIL_COLUMNS], GOOD))
    values.update(changes)
    return (file, line, exported, *[values[c.name] for c in S.RETAIL_COLUMNS])


SCHEMA = "src_file string, line_no long, exported_at timestamp, " + ", ".join(f"{c.name} string" for c in S.RETAIL_COLUMNS)


@pytest.fixture(scope="module")
def checked(spark):
    # Export rows made up for the test, most of them deliberately broken.
    rows = [
        row("b.csv", 2, T1),                                  # later file: ids after a.csv
        row("a.csv", 3, T0, sales="12.34565"),                 # five decimals, half rounds up
        row("a.csv", 2, T0),
        row("a.csv", 2, T0),                                   # exact copy of the line above
        row("a.csv", 4, T0, ship_mode=None, quantity="two"),   # two failing columns
        row("a.csv", 5, T0, city="x" * 51),                    # city over 50 characters
        row("a.csv", 6, T0, discount="20%"),
        row("a.csv", 7, T0, sales="1000000"),                  # does not fit decimal(10,4)
        row("a.csv", 8, T0, quantity="3.0"),
        row("a.csv", 9, T0, ship_mode="Ship Mode", sales="Sales", quantity="Quantity", discount="Discount", profit="Profit"),
        row("a.csv", 10, T0, profit="-0.12345"),               # half rounds away from zero
        row("a.csv", 11, T0, ship_mode="Ground "),             # trailing space kept
        row("a.csv", 12, T0, sales="1\n"),                     # trailing newline is not a number
        row("a.csv", 13, T0, quantity="99999999999"),
    ]
    return S.with_reasons(spark.createDataFrame(rows, SCHEMA)).cache()


def test_reasons_in_column_order(checked):
    got = {(r["src_file"], r["line_no"]): r["reasons"] for r in S.rejects(checked).collect()}
    assert got[("a.csv", 4)] == ["missing:ship_mode", "not_number:quantity"]
    assert got[("a.csv", 5)] == ["too_long:city"]
    assert got[("a.csv", 6)] == ["not_number:discount"]
    assert got[("a.csv", 7)] == ["too_large:sales"]
    assert got[("a.csv", 8)] == ["not_number:quantity"]
    assert got[("a.csv", 9)] == ["not_number:sales", "not_number:quantity", "not_number:discount", "not_number:profit"]
    assert got[("a.csv", 12)] == ["not_number:sales"]
    assert got[("a.csv", 13)] == ["too_large:quantity"]
    assert len(got) == 8


def test_staged_ids_follow_arrival_order(checked):
    staged = S.stage(checked, T1).orderBy("id").collect()
    assert [r["id"] for r in staged] == list(range(1, 7))
    # a.csv lines 2, 2 (copy), 3, 10, 11, then b.csv line 2
    assert staged[0]["sales"] == staged[1]["sales"] == Decimal("21.5700")
    assert staged[2]["sales"] == Decimal("12.3457")
    assert staged[3]["profit"] == Decimal("-0.1235")
    assert staged[4]["ship_mode"] == "Ground "
    assert staged[0]["postal_code"] == "04410"
    assert staged[0]["discount"] == Decimal("0.20")


def test_copies_and_summary(spark, checked):
    rejects = S.rejects(checked.unionByName(checked.where(F.col("line_no") == 4)))
    assert rejects.where(F.col("line_no") == 4).first()["copies"] == 2
    summary = {(r["column_name"], r["rule"]): r["violating_rows"] for r in S.constraint_summary(checked).collect()}
    assert summary[("quantity", "not_number")] == 3
    assert summary[("ship_mode", "missing")] == 1
    assert summary[("sales", "too_large")] == 1


def test_sequence_numbers_match_a_global_sort(spark):
    from martkit.operators.sequence import sequence_numbers

    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 7919 % 5000).alias("n")
    )
    numbered = sequence_numbers(df, "pos", bucket=[F.col("f"), F.floor(F.col("n") / 64)], order=[F.col("n")])
    got = [(r["f"], r["n"], r["pos"]) for r in numbered.collect()]
    expected = sorted((f, n) for f, n, _ in got)
    assert sorted(got, key=lambda t: t[2]) == [(f, n, i + 1) for i, (f, n) in enumerate(expected)]


def test_inferred_types(spark):
    df = spark.createDataFrame([("1", "1.5", "x"), ("2", None, "3")], "a string, b string, c string")
    out = S.infer_types(df, ["a", "b", "c"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "decimal(38,1)", "string"]


def test_inferred_decimals_keep_every_digit(spark):
    fraction = "0." + "1" * 25
    df = spark.createDataFrame([(fraction, "1" * 30), ("12.5", fraction)], "a string, b string")
    got = S.infer_types(df, ["a", "b"])
    assert [f.dataType.simpleString() for f in got.schema] == ["decimal(38,25)", "string"]
    assert got.first()["a"] == Decimal(fraction)
