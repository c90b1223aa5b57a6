"""Skill demand in job adverts.

Named queries take ``(spark, data_dir)`` and read ``job_adverts`` and
``skill_terms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.adverts import demand_trend, mention_pairs, mention_ranking
from martkit.sources.tables import read_table


def mention_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_ranking(read_table(spark, data_dir, "job_adverts"), read_table(spark, data_dir, "skill_terms", spread=False))


def mention_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that adverts of one level ask for together."""
    return mention_pairs(read_table(spark, data_dir, "job_adverts"), read_table(spark, data_dir, "skill_terms", spread=False))


def demand_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of jobs that ask for each term."""
    return demand_trend(read_table(spark, data_dir, "job_adverts"), read_table(spark, data_dir, "skill_terms", spread=False))
