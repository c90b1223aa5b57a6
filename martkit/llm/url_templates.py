"""Allow or block web addresses by rules, and all others by path templates learned from the rules.

Each host has a tree of path segments. A segment keeps a branch of its own only if
its labelled pages are blocked clearly more or less often than those of its
siblings. All others, such as page numbers, become one wildcard branch. A page is
blocked if most labelled pages of its template are, where a template with few
labels leans on the branch above it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.saved import saved

LEVELS = 8  # segments of a template; what follows doesn't refine it
CLEARLY = 3.0  # standard errors between a branch and its siblings
FEWEST = 5  # labelled pages of a branch of its own
PRIOR_PAGES = 4.0  # labelled pages that the branch above counts for
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A decision for a host with all its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case) and path of ``url``; both are empty without '://'."""
    after = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host, path = F.regexp_extract(after, r"^[^/?#]*", 0), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def longest_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def split_path(path: Column) -> Column:
    """Host-relative segments of a path, without the empty one before the first '/'."""
    return F.slice(F.split(path, "/"), 2, LEVELS)


def branches(labelled: DataFrame) -> DataFrame:
    """Children of every tree node: host, template, segment (null: all without a branch of their own), pages and blocked.

    ``labelled`` has host, template (of the levels above), segment, pages and blocked.
    """
    counts = labelled.groupBy("host", "template", "segment").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    node = counts.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"), F.sum("blocked").alias("all_blocked"))
    joined = counts.join(node, ["host", "template"])
    other_pages, share = F.col("all_pages") - F.col("pages"), F.col("all_blocked") / F.col("all_pages")
    difference = F.col("blocked") / F.col("pages") - F.try_divide(F.col("all_blocked") - F.col("blocked"), other_pages)
    error = F.sqrt(share * (1 - share) * (1 / F.col("pages") + F.try_divide(F.lit(1), other_pages)))
    stands_out = (F.col("pages") >= FEWEST) & (F.abs(difference) > CLEARLY * error)
    own = F.when(stands_out, F.col("segment"))
    return joined.groupBy("host", "template", own.alias("segment")).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))


def smoothed(blocked: Column, pages: Column, above: Column) -> Column:
    return (blocked + PRIOR_PAGES * above) / (pages + PRIOR_PAGES)


def with_purity(pages: DataFrame) -> DataFrame:
    """Add template and purity (share of blocked pages) to rows of host, path, and label: blocked (1), allowed (0) or null."""
    total = pages.agg(F.avg("label")).first()[0] or 0.0
    host = pages.where("label IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("_pages"), F.sum("label").alias("_blocked"))
    host = saved(host, "hosts")  # of known size, so a busy host's pages are only moved if there are too many hosts to send out
    rows = pages.join(host, "host", "left").select(
        *pages.columns, split_path(F.col("path")).alias("_segments"), F.lit("").alias("template"),
        F.coalesce(smoothed(F.col("_blocked"), F.col("_pages"), F.lit(total)), F.lit(total)).alias("purity"),
    )
    for level in range(LEVELS):
        rows = saved(rows, "templates")
        segment = F.get("_segments", F.lit(level))
        labelled = rows.where(F.col("label").isNotNull() & segment.isNotNull())
        if not labelled.take(1):
            break
        counts = labelled.select("host", "template", segment.alias("segment"), F.lit(1).alias("pages"), F.col("label").alias("blocked"))
        known = saved(branches(counts), "branches")
        own = known.where("segment IS NOT NULL").select("host", "template", F.col("segment").alias("_own"), F.struct("pages", "blocked").alias("_found"))
        rest = known.where("segment IS NULL").select("host", "template", F.struct("pages", "blocked").alias("_others"))
        rows = rows.withColumn("_segment", segment).join(own.withColumnRenamed("_own", "_segment"), ["host", "template", "_segment"], "left")
        rows = rows.join(rest, ["host", "template"], "left")
        found = F.when(F.col("_segment").isNotNull(), F.coalesce("_found", "_others"))
        name = F.when(F.col("_found").isNotNull(), F.col("_segment")).otherwise("*")
        rows = rows.select(
            *pages.columns, "_segments",
            F.when(F.col("_segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name)).alias("template"),
            F.coalesce(smoothed(found["blocked"], found["pages"], F.col("purity")), "purity").alias("purity"),
        )
    return rows.drop("_segments")


def judge(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), template and purity for every row of ``pages`` (page_id, url).

    The longest rule that fits decides. For all other pages the template does;
    its labels are the pages that rules decide. Null and malformed addresses
    have an empty host and path and are judged like any other host.
    """
    name, verdict = longest_rule(rules)
    parts = with_parts(pages.select("page_id", "url")).select("page_id", "host", "path", name.alias("rule"), verdict.alias("_ruled"))
    judged = with_purity(parts.withColumn("label", (F.col("_ruled") == "block").cast("int")))
    learned = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("_ruled", learned).alias("verdict"), "template", "purity")
