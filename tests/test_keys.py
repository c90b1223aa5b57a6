"""Hash and business keys against known vault hashes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.operators.vault import ENTITIES, keyed_full, with_link_key

# Three staged sales rows whose vault hashes are known.
ROWS = [
    (1, "Second Class", "Consumer", "Henderson", "Kentucky", "42420", "Furniture", "Bookcases", Decimal("261.9600"), 2, Decimal("0.00")),
    (2, "Second Class", "Consumer", "Henderson", "Kentucky", "42420", "Furniture", "Chairs", Decimal("731.9400"), 3, Decimal("0.00")),
    (3, "Second Class", "Corporate", "Los Angeles", "California", "90036", "Office Supplies", "Labels", Decimal("14.6200"), 2, Decimal("0.00")),
]
SCHEMA = (
    "id long, ship_mode string, segment string, city string, state string, postal_code string, category string, "
    "sub_category string, sales decimal(10,4), quantity int, discount decimal(5,2)"
)
EXPECTED = {
    1: {"location": "048bb5619eeb50645f3e592da8488bd7", "ship_mode": "795302073614c434ae74aba2b6b78605",
        "segment": "f8afcf8657de570a0369d438894eed5b", "product": "8e13f4002479c099065488f1b7ae7ad6",
        "transaction": "bdc6c1c4eb34a18898a01cbc5ae9a041", "link": "732893c498533a65b539c838c3f2ad42"},
    2: {"location": "048bb5619eeb50645f3e592da8488bd7", "product": "8009ed6bd4b432c50c510ab80e510a69",
        "transaction": "3b56e7b7a429966c4f5ab0914b53c9c5", "link": "2b16c37a0e7c1a6fb1ca2099434d80ad"},
    3: {"location": "5c39fb1d00595b66815cab25458257f5", "segment": "7effe80425095de4d5b996a01e4f00a3",
        "product": "443912722eda939132e655f448610e42", "transaction": "94008afa3fabecb84b8cb811d4c796dd",
        "link": "19a547ed049297a21667946d120fc3ab"},
}


@pytest.fixture(scope="module")
def keyed(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return {r["id"]: r for r in with_link_key(keyed_full(df)).collect()}


@pytest.mark.parametrize("row_id", [1, 2, 3])
def test_known_hashes(keyed, row_id):
    row = keyed[row_id]
    for name, digest in EXPECTED[row_id].items():
        column = "hkey_sales_link" if name == "link" else f"hkey_{name}"
        assert row[column] == digest, name


def test_business_keys_keep_staging_scale(keyed):
    assert keyed[1]["bkey_transaction"] == "Henderson|Kentucky|42420|Furniture|Bookcases|Consumer|Second Class|261.9600|2|0.00"
    assert keyed[1]["bkey_location"] == "Henderson|Kentucky|42420"


def test_unescaped_separator_shares_business_key_not_hash(spark):
    df = spark.createDataFrame(
        [(1, "a|b", "c"), (2, "a", "b|c")], "id long, category string, sub_category string"
    )
    product = [e for e in ENTITIES if e.name == "product"][0]
    parts = product.part_columns()
    from martkit.functions.keys import business_key, hash_key

    out = df.select(business_key(*parts).alias("b"), hash_key(*parts).alias("h")).collect()
    assert out[0]["b"] == out[1]["b"] == "a|b|c"
    assert out[0]["h"] != out[1]["h"]


def test_null_part_gives_null_key(spark):
    from martkit.functions.keys import business_key, hash_key

    df = spark.createDataFrame([("a", None)], "x string, y string")
    row = df.select(business_key(F.col("x"), F.col("y")).alias("b"), hash_key(F.col("x"), F.col("y")).alias("h")).first()
    assert row["b"] is None and row["h"] is None
