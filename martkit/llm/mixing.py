"""Mix a corpus to target shares of sources, languages and topics.

Documents are counted into cells (source, language, topic). Iterative
proportional fitting rakes the cells' token weights until every marginal
matches its target. A cell's weight over its tokens is its sampling rate;
rates are scaled so that the largest is 1, and each document is then kept
with the probability of its cell. The choice depends only on the document's
id and a seed, so reruns and retried tasks agree.

A few documents must not decide how much of the corpus stays. The cells that are
most in demand, up to one percent of all tokens, are therefore kept whole instead
of setting the scale, and may end up short of their targets.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.saved import saved

MARGINS = ("source", "lang", "topic")
FLATTENING = 0.9  # target share of a value ~ (its share of tokens) ** FLATTENING
SCARCE = 0.01  # share of tokens whose rates may lie above the scale
TOLERANCE = 1e-4  # largest difference allowed between a marginal share and its target
PASSES_PER_CHECK = 2
MOST_CHECKS = 30

# Topic of a text: the first pattern found in it, else "prose".
TOPIC_PATTERNS = {
    "licence": r"(?i)\blicen[cs]e",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9]",
    "table": r" \| ",
    "figures": r"[0-9]{3}",
}


def text_topic(text: Column) -> Column:
    """Topic of each text by :data:`TOPIC_PATTERNS`; a null text is prose."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Words of the text and one end mark, so no document weighs nothing."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def flattened_targets(cells: DataFrame, margin: str, flattening: float = FLATTENING) -> DataFrame:
    """Target share of each value of ``margin``: shares of tokens moved towards equal ones."""
    by_value = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(flattening)).alias("raw"))
    total = by_value.agg(F.sum("raw")).first()[0] or 1.0
    return by_value.select(margin, (F.col("raw") / total).alias("target"))


def wanted_targets(cells: DataFrame, margin: str, shares: dict[str | None, float]) -> DataFrame:
    """Target shares of the groups of ``margin``: those of ``shares``, and what they leave for all other values together."""
    held = {r[0] for r in cells.where(F.col(margin)["named"]).select(margin).distinct().select(f"{margin}.value").collect()}
    absent = [str(value) for value in shares if value not in held]
    if absent or sum(shares.values()) > 1 + TOLERANCE:
        raise ValueError(f"target shares of {margin} must name values of the corpus and sum to at most 1; not found: {', '.join(absent) or 'none'}")
    others = max(0.0, 1.0 - sum(shares.values()))
    share = F.lit(others)
    for value, wanted in shares.items():
        share = F.when(F.col(margin)["named"] & F.col(margin)["value"].eqNullSafe(F.lit(value)), wanted).otherwise(share)
    return cells.select(margin).distinct().select(margin, share.alias("target"))


def target_groups(cells: DataFrame, targets: dict[str, dict[str | None, float]]) -> DataFrame:
    """Add ``source_group`` and so on to ``cells``: the value, or one group for all values without a target if others have one."""
    groups = []
    for m in MARGINS:
        named = F.lit(True)
        if targets.get(m):
            named = F.coalesce(F.col(m).isin([v for v in targets[m] if v is not None]), F.lit(None in targets[m]))
        groups.append(F.struct(named.alias("named"), F.when(named, F.col(m)).alias("value")).alias(f"{m}_group"))
    return cells.select("*", *groups)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Fit the cells' weights to the target shares of every margin.

    ``cells`` has one row per combination of the margins, with its tokens.
    ``targets`` maps a margin to (value, target); null is a value like any
    other. Values without a target get weight 0. Returns ``cells`` with
    ``weight``, a share of the mixed corpus. If the margins cannot all be met
    (no cell joins the values that would be needed), the weights after the
    last pass are returned, with a warning that names the largest gap.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, wanted in targets.items():
        wanted = wanted.select(F.col(margin).alias("_value"), F.col("target").alias(f"_target_{margin}"))
        fitted = fitted.join(wanted, fitted[margin].eqNullSafe(wanted["_value"]), "left").drop("_value")
    fitted = fitted.fillna(0.0, [f"_target_{m}" for m in targets])

    def share(margin: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(margin))

    for _ in range(MOST_CHECKS):
        for _ in range(PASSES_PER_CHECK):
            for margin in targets:
                fitted = fitted.withColumn(
                    "weight", F.when(share(margin) > 0, F.col("weight") * F.col(f"_target_{margin}") / share(margin)).otherwise(0.0)
                )
        fitted = saved(fitted, "weights")
        gaps = fitted.select(F.greatest(F.lit(0.0), *[F.abs(share(m) - F.col(f"_target_{m}")) for m in targets]).alias("gap"))
        gap = gaps.agg(F.max("gap")).first()[0] or 0.0
        if gap <= TOLERANCE:
            break
    else:
        warnings.warn(f"the targets cannot all be met: a share is {gap:.4f} off", stacklevel=2)
    return fitted.select(*cells.columns, "weight")


def sampling_plan(
    docs: DataFrame,
    targets: dict[str, dict[str | None, float]] | None = None,
    seed: int = 0,
    flattening: float = FLATTENING,
    topic: Column | None = None,
) -> DataFrame:
    """Sampling decision for every row of ``docs`` (doc_id, text, source, lang).

    ``targets`` maps source, lang or topic to shares of tokens by value; values
    without one share the rest. A margin without targets gets flattened ones:
    every value's share of tokens, raised to ``flattening``. ``topic`` is a
    column of ``docs``, by default :func:`text_topic`.
    Returns doc_id, source, lang, topic, n_tokens, rate (weight of the
    document's cell over its tokens, 1 on average), probability and sampled.
    Null sources and languages are values of their own; empty and null texts
    have one token. Repeated rows get equal decisions. An empty table gives
    an empty result. Other columns are ignored.
    """
    topic = text_topic(F.col("text")) if topic is None else topic
    counted = saved(docs.select("doc_id", "source", "lang", topic.alias("topic"), token_count(F.col("text")).alias("n_tokens")), "counted")
    cells = saved(counted.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    targets = targets or {}
    grouped = saved(target_groups(cells, targets), "grouped-cells")
    shares = {
        f"{m}_group": wanted_targets(grouped, f"{m}_group", targets[m]) if targets.get(m) else flattened_targets(grouped, f"{m}_group", flattening)
        for m in MARGINS
    }
    weights = rake(grouped, shares)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    rates = weights.select(*MARGINS, "tokens", (F.col("weight") * total / F.col("tokens")).alias("rate"))
    most = rates.agg(F.percentile(F.round("rate", 6), F.lit(1 - SCARCE), F.col("tokens"))).first()[0] or 1.0

    keys = [counted[m].eqNullSafe(rates[m]) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 31)) / float(1 << 31)
    return (
        counted.join(rates, keys[0] & keys[1] & keys[2])
        .select(*[counted[c] for c in counted.columns], "rate", F.least(F.lit(1.0), F.col("rate") / most).alias("probability"))
        .withColumn("sampled", draw < F.col("probability"))
    )


def sample_documents(docs: DataFrame, targets: dict[str, dict[str | None, float]] | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that :func:`sampling_plan` samples, with all their columns."""
    chosen = sampling_plan(docs, targets, seed).where("sampled").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]), "left_semi")
