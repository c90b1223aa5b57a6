"""Raw CSV export files: line numbers, header skipping and positional fields."""

import csv
import random

from martkit.operators.staging import RETAIL_COLUMNS, with_reasons
from martkit.sources.exports import export_rows

HEADER = "Ship Mode,Segment,Country,City,State,Postal Code,Region,Category,Sub-Category,Sales,Quantity,Discount,Profit"


def test_export_rows(spark, tmp_path):
    # Export lines made up for the test: one quoted city with a comma, one short line.
    lines = [HEADER]
    for i in range(1, 2001):
        lines.append(f"Ground,Household,Norvania,City{i},Alyar,0{i:04d},Coastal,Garden,Hoses,{i}.5,{i % 7},0.2,-1.25")
    lines.append('Freight,Household,Norvania,"Port, North",Alyar,00001,Coastal,Garden,Hoses,1,1,0,1')
    lines.append("Ground,Household")
    (tmp_path / "store_a.csv").write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {r["line_no"]: r for r in export_rows(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == list(range(2, 2004))
    assert got[2]["city"] == "City1" and got[2]["postal_code"] == "00001" and got[2]["profit"] == "-1.25"
    assert got[1001]["city"] == "City1000" and got[1001]["sales"] == "1000.5"
    assert got[2002]["city"] == "Port, North"
    assert got[2003]["segment"] == "Household" and got[2003]["sales"] is None
    assert {r["src_file"] for r in got.values()} == {"store_a.csv"}
    reasons = {r["line_no"]: r["reasons"] for r in with_reasons(export_rows(spark, str(tmp_path))).collect()}
    assert reasons[2] == [] and "missing:sales" in reasons[2003]


def test_records_over_several_lines(spark, tmp_path):
    rng = random.Random(3)
    # Fields made up for the test: quotes, commas, backslashes, line breaks, spaces, NULL and empty text.
    values = [None, "", " a ", "a,b", 'say "hi"', "two\nlines", "\n\n", "cr\r\nlf", 'end"', "back\\slash", "é", "\\", '"', ",", "Ship Mode"]
    records = [[rng.choice(values) for _ in RETAIL_COLUMNS] for _ in range(3000)]

    def written(field):
        if field is None:
            return ""
        return '"' + field.replace('"', '""') + '"' if field == "" or set(field) & set(',"\r\n') else field

    text = "\n".join([HEADER, *(",".join(map(written, r)) for r in records)]) + "\n"
    assert len(list(csv.reader(text.splitlines(keepends=True)))) == len(records) + 1
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv").write_bytes((HEADER + "\n" + ",".join(["x"] * 13)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = export_rows(spark, str(tmp_path)).select("src_file", "row_no", *[c.name for c in RETAIL_COLUMNS]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {(r[0], r[1]): list(r)[2:] for r in got}
    assert len(got) == len(found) == len(records) + 1
    assert found["b.csv", 1] == ["x"] * 13
    assert [found["a.csv", n + 1] for n in range(len(records))] == records
