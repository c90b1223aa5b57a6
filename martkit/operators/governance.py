"""Column-level access policies: per-request decisions and governed reads.

A policy row grants a privilege on a table to a user ('*' = anyone / any
table), except for its excluded columns. A request is allowed when some
enabled, matching row covers every requested column; everything else is
denied by default. This is a guard inside the library, not a security
boundary: whoever can read the files can bypass it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from martkit.functions.timeutil import utc_date

# Policies are configuration; above this many rows they are not broadcast.
BROADCAST_POLICY_ROWS = 100_000

POLICY_KEY = ("policy_id", "user_name", "table_name", "privilege")
STAFF_COLUMNS = ("ssn", "name", "location")

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()), StructField("requested_at", TimestampType()),
        StructField("user_name", StringType()), StructField("table_name", StringType()),
        StructField("privilege", StringType()), StructField("columns", ArrayType(StringType())),
    ]
)


class AccessDenied(PermissionError):
    """Raised before any data is read when a request is not allowed."""


def split_staff_line(line: Column) -> list[Column]:
    """ssn, name, location: fields 1-3 of a comma-split line, NULL when missing.

    Quotes have no meaning and text is kept exactly (spaces, a trailing
    carriage return); fields past the third are dropped.
    """
    parts = F.split(line, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(STAFF_COLUMNS)]


def staff_rows(lines: DataFrame) -> DataFrame:
    return lines.select("src_file", "line_no", *split_staff_line(F.col("line")))


def _policies_by_privilege(policies: DataFrame) -> DataFrame:
    """Enabled policy rows folded into one array per lower-cased privilege."""
    enabled = policies.where(F.col("is_enabled")).select(
        F.lower("privilege").alias("_privilege"),
        F.struct(
            F.col("policy_id"),
            F.struct(*POLICY_KEY).alias("row"),
            F.col("user_name").alias("user"),
            F.lower("table_name").alias("table"),
            F.transform("excluded_columns", lambda c: F.lower(c)).alias("excluded"),
        ).alias("p"),
    )
    return enabled.groupBy("_privilege").agg(F.collect_list("p").alias("_policies"))


def _with_policies(requests: DataFrame, policies: DataFrame, broadcast_policies: bool | None) -> DataFrame:
    """Requests with the policies of their privilege that match them (_matching), and those of them that allow them (_allowing)."""
    cols = F.transform(F.filter("columns", lambda c: c.isNotNull()), lambda c: F.lower(c))
    req = requests.select(
        "request_id", "user_name", "requested_at", "table_name",
        F.lower("privilege").alias("_privilege"), cols.alias("_cols"),
    )
    folded = _policies_by_privilege(policies)
    if broadcast_policies is None:
        broadcast_policies = policies.count() <= BROADCAST_POLICY_ROWS
    if broadcast_policies:
        folded = F.broadcast(folded)
    joined = req.join(folded, "_privilege", "left")
    star = F.exists("_cols", lambda c: c == F.lit("*"))
    usable = F.col("_cols").isNotNull() & (F.size("_cols") > 0)

    def matches(p):
        return ((p["user"] == F.col("user_name")) | (p["user"] == F.lit("*"))) & (
            (p["table"] == F.lower("table_name")) | (p["table"] == F.lit("*"))
        )

    def covers(p):
        return usable & F.when(star, F.size(p["excluded"]) == 0).otherwise(
            ~F.exists("_cols", lambda c: F.array_contains(p["excluded"], c))
        )

    matched = joined.withColumn("_matching", F.filter(F.coalesce("_policies", F.array()), matches))
    return matched.withColumn("_allowing", F.filter("_matching", covers))


def decide(requests: DataFrame, policies: DataFrame, broadcast_policies: bool | None = None) -> DataFrame:
    """Decision per request: allow with the smallest allowing policy_id, else deny.

    Matching: user exactly or '*', table ignoring case or '*', privilege
    ignoring case. Requested columns: NULL elements ignored, case ignored,
    '*' anywhere means every column (allowed only with no exclusions). A
    NULL or empty column list is denied.

    Policies are folded into one row per privilege and joined on it, so
    each request meets at most one small array and is decided in place:
    with the policy table broadcast (its row count checked) the whole audit
    is a map-only pass over the requests, with no shuffle.
    """
    policy_id = F.array_min(F.transform("_allowing", lambda p: p["policy_id"]))
    decided = _with_policies(requests, policies, broadcast_policies).select("request_id", "user_name", "requested_at", policy_id.alias("policy_id"))
    return decided.select(
        "request_id", "user_name", "requested_at",
        F.when(F.col("policy_id").isNotNull(), F.lit("allow")).otherwise(F.lit("deny")).alias("decision"),
        "policy_id",
    )


def grant_usage(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Per policy row: requests that it matches, allows, and alone allows, and when it last allowed one.

    Counts are added up in the tasks that read the requests.
    """
    checked = _with_policies(requests, policies, None).select("requested_at", "_allowing", F.explode("_matching").alias("p"))
    allowed = F.array_contains("_allowing", F.col("p"))
    used = checked.groupBy("p.row").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(allowed).alias("allowed"), F.count_if(allowed & (F.size("_allowing") == 1)).alias("needed"),
        F.max(F.when(allowed, F.col("requested_at"))).alias("last_allowed_at"),
    )
    rows = policies.select(*POLICY_KEY, F.struct(*POLICY_KEY).alias("row")).join(used, "row", "left")
    return rows.select(*POLICY_KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched", "allowed", "needed")], "last_allowed_at")


def denials_by_user(decisions: DataFrame) -> DataFrame:
    """Requests and denials per (user name as logged, UTC day)."""
    return decisions.groupBy("user_name", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("decision") == "deny").alias("denied"),
    )


def governed_select(
    spark: SparkSession,
    table: DataFrame,
    table_name: str,
    policies: DataFrame,
    user: str,
    columns: Sequence[str],
    privilege: str = "select",
) -> DataFrame:
    """Read the requested columns of ``table`` if policy allows, else raise :class:`AccessDenied`.

    The decision is made on a one-row request against the policy table, so
    it fails before the governed table is scanned. A '*' request by a user
    with excluded columns fails rather than being narrowed. The result is
    wrapped in an alias, so other columns cannot be reached to filter or
    sort.
    """
    request = spark.createDataFrame([(0, None, user, table_name, privilege, list(columns))], REQUEST_SCHEMA)
    verdict = decide(request, policies).first()
    if verdict is None or verdict["decision"] != "allow":
        raise AccessDenied(
            f"Permission denied: user [{user}] does not have [{privilege}] privilege on [{table_name}]"
        )
    available = {c.lower(): c for c in table.columns}
    wanted: list[str] = []
    for c in columns:
        if c is None:
            continue
        if c == "*":
            wanted.extend(table.columns)
        elif c.lower() in available:
            wanted.append(available[c.lower()])
        else:
            raise AccessDenied(f"column [{c}] does not exist in [{table_name}]")
    return table.select(*wanted).alias(f"governed_{table_name}")
