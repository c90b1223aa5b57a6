"""Governed employee table and access-policy audit.

Named queries take ``(spark, data_dir)`` and read ``staff_lines`` (lines of
the employee text files), ``access_policies`` and ``access_requests``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import governance as G
from martkit.sources.tables import read_table
from martkit.sources.text_tables import define_text_table

DEFAULT_USER = "u_analyst1"
DEFAULT_COLUMNS = ("name",)
STAFF_TABLE = "staff"


def staff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee-file line: ssn, name, location split at commas."""
    return G.staff_rows(read_table(spark, data_dir, "staff_lines"))


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy table: small configuration, read as is."""
    return read_table(spark, data_dir, "access_policies", spread=False)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_requests")


def define_staff_table(spark: SparkSession, folder: str) -> DataFrame:
    """The employee table over a folder of text files: src_file, line_no, ssn, name, location."""
    return define_text_table(spark, STAFF_TABLE, folder, list(G.STAFF_COLUMNS))


def governed_select_query(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, columns: Sequence[str] = DEFAULT_COLUMNS
) -> DataFrame:
    """The requested employee columns if the user may read them; raises otherwise."""
    staff = staff_table(spark, data_dir).select(*G.STAFF_COLUMNS)
    return G.governed_select(spark, staff, STAFF_TABLE, policies(spark, data_dir), user, columns)


def access_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.decide(requests(spark, data_dir), policies(spark, data_dir)).select("request_id", "decision", "policy_id")


def denials_by_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.denials_by_user(G.decide(requests(spark, data_dir), policies(spark, data_dir)))


def grant_usage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each access grant is used and needed."""
    return G.grant_usage(requests(spark, data_dir), policies(spark, data_dir))
