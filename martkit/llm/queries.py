"""Named queries over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import exact_dedup, lattice_model, lexical_search, main_text, mixing, near_dedup, packing, quality, repeated_passages, toxicity, url_templates
from martkit.llm.url_templates import Rule
from martkit.sources.tables import table_path

# Hosts (with their subdomains) and paths that are allowed or blocked outright.
URL_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _scored(scores: DataFrame, folds: int, fold: int, *more: str) -> DataFrame:
    return scores.select(
        "doc_id",
        quality.held_out(F.col("doc_id"), folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *more,
    )


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents"))


def source_mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate and decision of every document for the target shares."""
    return mixing.sampling_plan(_table(spark, data_dir, "documents"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never trained on."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(~quality.held_out(F.col("doc_id"), 3, 1)), "quality")
    return _scored(quality.score_documents(docs, model), 3, 1)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; a fifth of the ids is never trained on."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~quality.held_out(F.col("doc_id"), 5, 0)), "toxic")
    return _scored(toxicity.score_documents(docs, model), 5, 0, "sentences")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_pages(pages, main_text.learn_counts(pages))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that occurred earlier."""
    return repeated_passages.remove_repeated(_table(spark, data_dir, "documents"))


def lattice_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of the ids is never learned from."""
    fold = quality.held_out(F.col("doc_id"), 10, 0)
    scores = lattice_model.score_texts(_table(spark, data_dir, "documents"), ~fold, F.col("lang"), os.environ["TOKENIZER_DIR"])
    return scores.select("doc_id", fold.alias("held_out"), *scores.columns[1:])


def lexical_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address."""
    return url_templates.judge(_table(spark, data_dir, "pages"), URL_RULES)
