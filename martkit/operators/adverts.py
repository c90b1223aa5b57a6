"""Skill and tool mentions in job adverts, ranked per seniority level.

A term is mentioned when an advert body contains one of its aliases,
ignoring case, with no letter, digit or underscore right before or after
it. The first word of an alias is then a whole word of the body, so adverts
and aliases are joined on words alone. Aliases of more than one word are then
looked up in the bodies that hold their first word. The term list may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.timeutil import utc_date

WORD_CHAR = r"[\p{L}\p{Nd}_]"
NOT_WORD = r"[^\p{L}\p{Nd}_]+"


def level_group(level: Column) -> Column:
    """Level with surrounding spaces removed, lower-cased; NULL becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(level)), F.lit("unknown"))


def mentions(adverts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each (advert_id, level, term) once for every term that an advert mentions."""
    alias = F.lower(F.col("alias"))
    quoted = F.concat(F.lit(rf"(?<!{WORD_CHAR})\Q"), alias, F.lit(rf"\E(?!{WORD_CHAR})"))
    aliases = terms.select("term", F.explode("aliases").alias("alias")).where("alias <> ''").select(
        "term", F.regexp_extract(alias, f"{WORD_CHAR}+", 0).alias("word"), alias.alias("alias"), quoted.alias("pattern")
    )
    adverts = adverts.select("advert_id", level_group(F.col("level")).alias("level"), F.lower("body").alias("body"))
    # An alias without a letter or digit has the empty word.
    words = F.array_distinct(F.concat(F.split("body", NOT_WORD), F.array(F.lit(""))))
    found = adverts.select("advert_id", "level", F.explode(words).alias("word")).join(aliases, "word")
    whole = found.where("alias = word").select("advert_id", "level", "term")
    begun = found.where("alias <> word").select("advert_id", "level", "term", "pattern")
    longer = begun.join(adverts.select("advert_id", "body"), "advert_id").where(F.expr("body rlike pattern"))
    return whole.union(longer.select("advert_id", "level", "term")).distinct()


def mention_ranking(adverts: DataFrame, terms: DataFrame) -> DataFrame:
    """Adverts (by advert_id) per (level, term) mentioning the term, ranked within each level."""
    counts = mentions(adverts, terms).groupBy("level", "term").agg(F.count(F.lit(1)).alias("adverts"))
    w = Window.partitionBy("level").orderBy(F.desc("adverts"))
    return counts.withColumn("mention_rank", F.rank().over(w).cast("int"))


def mention_pairs(adverts: DataFrame, terms: DataFrame) -> DataFrame:
    """Adverts per level and pair of terms that mention both; ``term_a`` comes before ``term_b``.

    The pairs of each advert are made from its sorted terms and added up before they are shuffled.
    """
    found = mentions(adverts, terms).groupBy("advert_id", "level").agg(F.sort_array(F.collect_set("term")).alias("terms"))

    def with_later(term: Column, position: Column) -> Column:
        later = F.slice("terms", position + 2, F.size("terms"))
        return F.transform(later, lambda other: F.struct(term.alias("term_a"), other.alias("term_b")))

    pairs = F.flatten(F.transform("terms", with_later))
    return found.select("level", F.inline(pairs)).groupBy("level", "term_a", "term_b").agg(F.count(F.lit(1)).alias("adverts"))


def demand_trend(adverts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per month and term, the share of jobs that mention the term, and the share in the month before with jobs.

    Adverts with the same title, body and level are one job of the month in which it was first posted.
    """
    job = F.sha2(F.to_json(F.struct("title", "body", "level")), 256)
    jobs = adverts.groupBy(job.alias("job")).agg(F.min("advert_id").alias("advert_id"), F.trunc(utc_date(F.min("posted_at")), "month").alias("month"))
    jobs = jobs.select("advert_id", "month")
    found = mentions(adverts, terms).select("advert_id", "term").join(jobs, "advert_id").groupBy("month", "term").agg(F.count(F.lit(1)).alias("mentioning"))
    names = [r[0] for r in terms.select("term").distinct().collect()]  # the configured list
    months = jobs.groupBy("month").agg(F.count(F.lit(1)).alias("jobs")).select("*", F.explode(F.lit(names)).alias("term"))
    counted = months.join(found, ["month", "term"], "left").select("month", "term", "jobs", F.coalesce("mentioning", F.lit(0)).alias("mentioning"))
    shares = counted.withColumn("share_percent", F.col("mentioning") * 100.0 / F.col("jobs"))
    return shares.withColumn("previous_percent", F.lag("share_percent").over(Window.partitionBy("term").orderBy("month")))
