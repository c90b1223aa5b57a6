"""Reference SQL (DuckDB dialect) for the retail warehouse queries.

Each statement reads the raw ``retail_rows`` table and states, in plain
SQL, what the matching Spark query returns: staging rules, first-write-wins
vault tables, marts with exact half-away-from-zero rounding (ratios are
computed on scaled integers, because DuckDB divides decimals in floating
point), and the reports. Tests run these in DuckDB and compare.
"""

from __future__ import annotations

_TEXT = [
    ("ship_mode", 50), ("segment", 50), ("country", 50), ("city", 50), ("state", 50), ("postal_code", 50),
    ("region", 50), ("category", 100), ("sub_category", 100),
]
_NUMBERS = [
    ("sales", "DECIMAL(10,4)", "-?[0-9]+(\\.[0-9]+)?"),
    ("quantity", "INTEGER", "-?[0-9]+"),
    ("discount", "DECIMAL(5,2)", "-?[0-9]+(\\.[0-9]+)?"),
    ("profit", "DECIMAL(10,4)", "-?[0-9]+(\\.[0-9]+)?"),
]


def _reason_list() -> str:
    items = [
        f"CASE WHEN {c} IS NULL THEN 'missing:{c}' WHEN length({c}) > {n} THEN 'too_long:{c}' END" for c, n in _TEXT
    ]
    items += [
        f"CASE WHEN {c} IS NULL THEN 'missing:{c}' WHEN NOT regexp_full_match({c}, '{p}') THEN 'not_number:{c}' "
        f"WHEN TRY_CAST({c} AS {t}) IS NULL THEN 'too_large:{c}' END"
        for c, t, p in _NUMBERS
    ]
    return "list_filter([" + ",\n    ".join(items) + "], lambda x: x IS NOT NULL)"


LOAD_TS = "TIMESTAMPTZ '2024-07-02 00:00:00+00'"

CHECKED_CTE = f"""checked AS (
  SELECT *, {_reason_list()} AS reasons FROM retail_rows
)"""

STAGED_CTE = f"""staged AS (
  SELECT row_number() OVER (ORDER BY exported_at, src_file, line_no) AS id,
    ship_mode, segment, country, city, state, postal_code, region, category, sub_category,
    CAST(sales AS DECIMAL(10,4)) AS sales, CAST(quantity AS INTEGER) AS quantity,
    CAST(discount AS DECIMAL(5,2)) AS discount, CAST(profit AS DECIMAL(10,4)) AS profit,
    {LOAD_TS} AS loaded_at
  FROM checked WHERE len(reasons) = 0
)"""


def _bkey(parts: list[str]) -> str:
    return " || '|' || ".join(parts)


def _hkey(parts: list[str]) -> str:
    return "md5(" + " || '||' || ".join(parts) + ")"


_PARTS = {
    "ship_mode": ["ship_mode"],
    "segment": ["segment"],
    "product": ["category", "sub_category"],
    "location": ["city", "state", "postal_code"],
    "transaction": [
        "city", "state", "postal_code", "category", "sub_category", "segment", "ship_mode",
        "CAST(sales AS VARCHAR)", "CAST(quantity AS VARCHAR)", "CAST(discount AS VARCHAR)",
    ],
}
_ATTRS = {
    "ship_mode": ["ship_mode"],
    "segment": ["segment"],
    "product": ["category", "sub_category"],
    "location": ["country", "city", "state", "postal_code", "region"],
    "transaction": ["sales", "quantity", ("CAST(discount AS DECIMAL(5,4))", "discount"), "profit"],
}

KEYED_CTE = "keyed AS (\n  SELECT *,\n    " + ",\n    ".join(
    f"{_bkey(p)} AS bkey_{n}, {_hkey(p)} AS hkey_{n}" for n, p in _PARTS.items()
) + "\n  FROM staged\n)"


def _hub_cte(n: str) -> str:
    return f"hub_{n} AS (SELECT arg_min(hkey_{n}, id) AS hkey_{n}, bkey_{n}, {LOAD_TS} AS loaded_at FROM keyed GROUP BY bkey_{n})"


def _sat_cte(n: str) -> str:
    pairs = [a if isinstance(a, tuple) else (a, a) for a in _ATTRS[n]]
    cols = ", ".join(f"arg_min({expr}, id) AS {name}" for expr, name in pairs)
    return f"sat_{n} AS (SELECT hkey_{n}, {cols}, {LOAD_TS} AS loaded_at FROM keyed GROUP BY hkey_{n})"


_LINK_ORDER = ["transaction", "ship_mode", "segment", "product", "location"]

LINK_CTE = (
    "link_src AS (SELECT md5(" + " || '||' || ".join(f"bkey_{n}" for n in _LINK_ORDER) + ") AS hkey_sales_link, * FROM keyed),\n"
    "link_first AS (SELECT hkey_sales_link, "
    + ", ".join(f"arg_min(bkey_{n}, id) AS bkey_{n}" for n in _LINK_ORDER)
    + " FROM link_src GROUP BY hkey_sales_link),\n"
    "link_sales AS (SELECT l.hkey_sales_link, "
    + ", ".join(f"h_{n}.hkey_{n}" for n in _LINK_ORDER)
    + f", {LOAD_TS} AS loaded_at FROM link_first l "
    + " ".join(f"JOIN hub_{n} h_{n} ON h_{n}.bkey_{n} = l.bkey_{n}" for n in _LINK_ORDER)
    + ")"
)

VAULT_CTES = ",\n".join(
    [CHECKED_CTE, STAGED_CTE, KEYED_CTE]
    + [_hub_cte(n) for n in _PARTS]
    + [_sat_cte(n) for n in _PARTS]
    + [LINK_CTE]
)


def _round_div(num: str, den: str, scale_factor: str) -> str:
    """round_half_away(num * scale_factor / den) on HUGEINT operands (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) * {scale_factor} + {den}) // (2 * {den})))"


def _hundredths(q: str) -> str:
    """An integer count of hundredths as an exact DECIMAL with two places."""
    return f"(CAST({q} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)))"


def _product_mart(group: list[str], location_cols: list[str]) -> str:
    g = ", ".join(group)
    loc = ", ".join(f"sl.{c}" for c in location_cols)
    pu, su = "CAST(p * 10000 AS HUGEINT)", "CAST(s * 10000 AS HUGEINT)"
    return f"""WITH {VAULT_CTES},
raw AS (
  SELECT {loc}, sp.category, sp.sub_category, count(*) AS n, sum(st.sales) AS s, sum(st.profit) AS p, sum(st.quantity) AS q
  FROM link_sales l JOIN sat_location sl USING (hkey_location) JOIN sat_product sp USING (hkey_product)
  JOIN sat_transaction st USING (hkey_transaction)
  GROUP BY ALL
)
SELECT {g}, CAST(n AS INTEGER) AS transaction_count, CAST(s AS DECIMAL(15,2)) AS total_sales,
  CAST(p AS DECIMAL(15,2)) AS total_profit, CAST(q AS INTEGER) AS total_quantity,
  CAST(CASE WHEN s > 0 THEN {_hundredths(_round_div(pu, su, '10000'))} ELSE 0 END AS DECIMAL(5,2)) AS profit_to_sales_percent
FROM raw"""


REGION_CATEGORY_MART_SQL = _product_mart(["region", "category", "sub_category"], ["region"])
CITY_CATEGORY_MART_SQL = _product_mart(["state", "city", "category", "sub_category"], ["state", "city"])

_SEGMENT_RAW = f"""raw AS (
  SELECT sg.segment, sl.region, sm.ship_mode, count(*) AS n, sum(st.sales) AS s, sum(st.profit) AS p,
    sum(st.discount) AS d
  FROM link_sales l JOIN sat_segment sg USING (hkey_segment) JOIN sat_location sl USING (hkey_location)
  JOIN sat_ship_mode sm USING (hkey_ship_mode) JOIN sat_transaction st USING (hkey_transaction)
  GROUP BY ALL
)"""

CUSTOMER_SEGMENT_MART_SQL = f"""WITH {VAULT_CTES},
{_SEGMENT_RAW}
SELECT segment, region, ship_mode, CAST(n AS INTEGER) AS transaction_count,
  CAST(s AS DECIMAL(15,2)) AS total_sales, CAST(p AS DECIMAL(15,2)) AS total_profit,
  CAST({_hundredths(_round_div('CAST(d * 10000 AS HUGEINT)', 'CAST(n AS HUGEINT)', '1'))} AS DECIMAL(5,2)) AS avg_discount,
  CAST({_hundredths(_round_div('CAST(s * 10000 AS HUGEINT)', 'CAST(n * 100 AS HUGEINT)', '1'))} AS DECIMAL(10,2)) AS avg_sales_per_transaction
FROM raw"""

STAGING_SQL = f"WITH {CHECKED_CTE},\n{STAGED_CTE}\nSELECT * FROM staged"

REJECTS_SQL = f"""WITH {CHECKED_CTE}
SELECT src_file, line_no, CAST(count(*) AS INTEGER) AS copies, any_value(reasons) AS reasons
FROM checked WHERE len(reasons) > 0 GROUP BY src_file, line_no"""

CONSTRAINT_SUMMARY_SQL = f"""WITH {CHECKED_CTE},
r AS (SELECT unnest(reasons) AS reason FROM checked)
SELECT split_part(reason, ':', 2) AS column_name, split_part(reason, ':', 1) AS rule, count(*) AS violating_rows
FROM r GROUP BY ALL"""

KEYED_STAGING_SQL = f"WITH {CHECKED_CTE},\n{STAGED_CTE},\n{KEYED_CTE}\nSELECT id, " + ", ".join(
    f"bkey_{n}, hkey_{n}" for n in _PARTS
) + " FROM keyed"


def vault_table_sql(table: str) -> str:
    """Reference SQL of one vault table loaded into an empty vault."""
    return f"WITH {VAULT_CTES}\nSELECT * FROM {table}"


def _segment_margin_sql() -> str:
    head, _, tail = CUSTOMER_SEGMENT_MART_SQL.partition("\nSELECT ")
    return f"""{head},
mart AS (SELECT {tail}),
r AS (
  SELECT segment, avg_sales_per_transaction AS avg_check, total_profit,
    sign(tp) * sign(ts) * ((2 * abs(tp) * CAST('100000000000000000000' AS HUGEINT) + abs(ts)) // (2 * abs(ts))) AS q
  FROM (SELECT *, CAST(total_profit * 100 AS HUGEINT) AS tp, CAST(total_sales * 100 AS HUGEINT) AS ts
        FROM mart WHERE region = 'Coastal')
)
SELECT segment, avg_check, total_profit,
  CAST(CASE WHEN q < 0 THEN '-' ELSE '' END || CAST(abs(q) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' ||
       lpad(CAST(abs(q) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS profit_to_sales_percent
FROM r ORDER BY profit_to_sales_percent DESC"""


SEGMENT_MARGIN_SQL = _segment_margin_sql()


def _with_mart(mart_sql: str, body: str) -> str:
    head, _, tail = mart_sql.partition("\nSELECT ")
    return f"{head},\nmart AS (SELECT {tail})\n{body}"


TOP_PROFIT_SQL = _with_mart(
    REGION_CATEGORY_MART_SQL,
    "SELECT region, category, sub_category, total_profit FROM mart ORDER BY total_profit DESC, region, category, sub_category LIMIT 5",
)

def _leaders_sql(mart_sql: str, entity: str, measure_sum: str, rank_col: str, pick_from: str, pick_col: str, pick_out: str,
                 pick_value: str, pick_value_out: str, value_type: str) -> str:
    head, _, tail = mart_sql.partition("\nSELECT ")
    return f"""{head},
mart AS (SELECT {tail}),
per_entity AS (SELECT {entity}, sum(total_profit) AS {measure_sum} FROM mart GROUP BY {entity}),
per_pick AS (SELECT {entity}, {pick_col}, sum({pick_from}) AS v FROM mart GROUP BY {entity}, {pick_col}),
ranked_pick AS (SELECT *, row_number() OVER (PARTITION BY {entity} ORDER BY v DESC, {pick_col}) AS rn FROM per_pick)
SELECT e.{entity}, CAST(e.{measure_sum} AS DECIMAL(25,2)) AS {measure_sum},
  CAST(rank() OVER (ORDER BY e.{measure_sum} DESC) AS INTEGER) AS {rank_col},
  p.{pick_col} AS {pick_out}, CAST(p.v AS {value_type}) AS {pick_value_out}
FROM per_entity e JOIN ranked_pick p ON p.{entity} = e.{entity} AND p.rn = 1"""


REGION_LEADERS_SQL = _leaders_sql(
    REGION_CATEGORY_MART_SQL, "region", "region_profit", "profit_rank", "total_sales", "category", "top_category",
    "v", "top_category_sales", "DECIMAL(25,2)",
)
SEGMENT_PREFERENCES_SQL = _leaders_sql(
    CUSTOMER_SEGMENT_MART_SQL, "segment", "segment_profit", "profit_rank", "transaction_count", "ship_mode",
    "preferred_ship_mode", "v", "preferred_transactions", "BIGINT",
)

TOP_SUBCATEGORIES_SQL = _with_mart(
    REGION_CATEGORY_MART_SQL,
    """, ranked AS (SELECT region, category, sub_category, total_profit,
  row_number() OVER (PARTITION BY region ORDER BY total_profit DESC, category, sub_category) AS position FROM mart)
SELECT region, CAST(position AS INTEGER) AS position, category, sub_category, total_profit FROM ranked WHERE position <= 5""",
)

TRANSACTION_KEY_CONFLICTS_SQL = f"""WITH {CHECKED_CTE},
{STAGED_CTE},
{KEYED_CTE}
SELECT hkey_transaction, count(*) AS staged_rows, count(DISTINCT profit) AS distinct_profits,
  min(id) AS first_id, arg_min(profit, id) AS kept_profit
FROM keyed GROUP BY hkey_transaction HAVING count(*) >= 2"""

LOCATION_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {CHECKED_CTE},
{STAGED_CTE},
{KEYED_CTE}
SELECT hkey_location, arg_min(bkey_location, id) AS bkey_location, count(*) AS staged_rows,
  count(DISTINCT (country, region)) AS variants, arg_min(country, id) AS kept_country, arg_min(region, id) AS kept_region
FROM keyed GROUP BY hkey_location HAVING count(DISTINCT (country, region)) > 1"""

LINK_INTEGRITY_SQL = f"""WITH {VAULT_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS entity, count(*) AS link_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hub_{n} h WHERE h.hkey_{n} = l.hkey_{n})) AS missing_in_hub,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sat_{n} s WHERE s.hkey_{n} = l.hkey_{n})) AS missing_in_satellite
FROM link_sales l"""
    for n in _LINK_ORDER
)

TRANSACTION_VERSIONS_SQL = f"""WITH {CHECKED_CTE},
{STAGED_CTE},
{KEYED_CTE},
places AS (
  SELECT row_number() OVER (ORDER BY exported_at, src_file, line_no) AS id, exported_at, src_file FROM checked WHERE len(reasons) = 0
),
f AS (
  SELECT hkey_transaction, exported_at, src_file, arg_min(profit, id) AS profit FROM keyed JOIN places USING (id) GROUP BY ALL
),
v AS (SELECT *, lag(profit) OVER (PARTITION BY hkey_transaction ORDER BY exported_at, src_file) AS before FROM f)
SELECT hkey_transaction, CAST(row_number() OVER w AS INTEGER) AS version_no, profit, src_file, exported_at AS valid_from,
  lead(exported_at) OVER w AS valid_to
FROM v WHERE before IS DISTINCT FROM profit WINDOW w AS (PARTITION BY hkey_transaction ORDER BY exported_at, src_file)"""

RECONCILIATION_SQL = f"""WITH {VAULT_CTES},
s AS (SELECT region, count(*) AS n, sum(sales) AS sales, sum(profit) AS profit FROM staged GROUP BY region),
v AS (
  SELECT sl.region, count(*) AS n, sum(st.sales) AS sales, sum(st.profit) AS profit
  FROM link_sales l JOIN sat_location sl USING (hkey_location) JOIN sat_transaction st USING (hkey_transaction) GROUP BY sl.region
)
SELECT region, coalesce(s.n, 0) AS staged_rows, CAST(coalesce(s.sales, 0) AS DECIMAL(20,4)) AS staged_sales,
  CAST(coalesce(s.profit, 0) AS DECIMAL(20,4)) AS staged_profit, coalesce(v.n, 0) AS vault_transactions,
  CAST(coalesce(v.sales, 0) AS DECIMAL(20,4)) AS vault_sales, CAST(coalesce(v.profit, 0) AS DECIMAL(20,4)) AS vault_profit
FROM s FULL JOIN v USING (region)"""

HUB_SQL = {n: vault_table_sql(f"hub_{n}") for n in _PARTS}
SATELLITE_SQL = {n: vault_table_sql(f"sat_{n}") for n in _PARTS}
LINK_SALES_SQL = vault_table_sql("link_sales")
