"""Near-duplicate classes of documents with SetSketch registers.

A document is the set of its five-word shingles. Each shingle sends a Poisson
process of events to 128 registers; a register keeps the time of its first
event on an exponential scale, cut off at both ends and stored as a 16-bit
level. Registers of a union are the maxima of the parts' registers, and two
documents agree in a register about as often as their sets are similar.

1. Documents with equal sets are one class from the start.
2. Bands of four registers bring similar classes together.
3. In each band group one member is compared with all others, so large groups
   of copies don't make all pairs. This repeats with other members as long as
   it halves the number of unconnected pairs. Those left are compared if they
   share a rare shingle, as all similar pairs do: no link is lost.
4. A comparison first estimates the similarity from both registers and both
   set sizes by maximum likelihood. Pairs that could reach the threshold are
   confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.words import distinct_pairs, find_words, mix, shingles, text_runs
from martkit.llm.saved import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILAR_PERCENT = 75
REGISTERS = 128
BAND = 4  # registers a band; a pair at the threshold misses all 32 bands with chance 5e-6
BASE = 1.001
TOP_LEVEL = 4000  # level of an event at time 1
EVENT_BLOCKS = (1, 1, 2, 4, 8, 16, 32, 64)  # events drawn at once for each shingle; the last size repeats
UNLIKELY = 20.0  # a pair is ruled out if its sketches are exp(20) times likelier below the threshold


def sketch(doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """Registers (16-bit levels, 0: no event yet) of each text's shingles."""
    table = np.zeros(docs * REGISTERS, dtype=np.uint16)
    time, drawn, block = np.zeros(len(doc)), 0, 0
    while len(doc):
        size = EVENT_BLOCKS[min(block, len(EVENT_BLOCKS) - 1)]
        event = np.arange(drawn + 1, drawn + size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draw = mix(value[:, None] ^ event[None, :])
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / REGISTERS
        times = time[:, None] + np.cumsum(wait, axis=1)
        level = np.clip(TOP_LEVEL - np.log(times) / math.log(BASE), 1, 65535).astype(np.uint16)
        np.maximum.at(table, (doc[:, None] * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64)).ravel(), level.ravel())
        lowest = table.reshape(docs, REGISTERS).min(axis=1)
        going = level[:, -1] > lowest[doc]  # later events only have lower levels
        doc, value, time = doc[going], value[going], times[going, -1]
        drawn, block = drawn + size, block + 1
    return table.reshape(docs, REGISTERS)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_digest and registers of every row of ``docs`` (doc_id, text)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes: list[int] = []
            digests: list[bytes] = []
            registers: list[bytes] = []
            for _, data, offsets in text_runs(batch.column("text")):
                size = len(offsets) - 1
                doc, value = distinct_pairs(*shingles(find_words(data, offsets), size))
                edges = np.searchsorted(doc, np.arange(size + 1))
                sizes += np.diff(edges).tolist()
                digests += [hashlib.blake2b(value[a:b].tobytes(), digest_size=16).digest() for a, b in zip(edges, edges[1:])]
                registers += [row.tobytes() for row in sketch(doc, value, size)]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_digest", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch_batches, f"doc_id {kind}, n_shingles long, set_digest binary, registers binary")


def possible(one: np.ndarray, other: np.ndarray, one_size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Whether each pair of sketches may reach the threshold: joint maximum-likelihood estimate of the similarity.

    Given the set sizes and a similarity, the chances that one register is
    above, below or equal to the other follow from the exponential levels.
    """
    above, below = (one > other).sum(axis=1), (one < other).sum(axis=1)
    equal = REGISTERS - above - below
    share = one_size / (one_size + other_size)
    limit = SIMILAR_PERCENT / 100
    grid = np.append(np.linspace(0, limit, 16), limit)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE)

    fits = []
    for similarity in grid:
        up, down = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
        fits.append(above * np.log(up + 1e-12) + below * np.log(down + 1e-12) + equal * np.log(np.maximum(1 - up - down, 1e-12)))
    return np.max(fits, axis=0) - fits[-1] < UNLIKELY


def linked_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    ends = [sets.select(F.col("id").alias(e), F.col("n_shingles").alias(f"{e}_size"), F.col("registers").alias(f"{e}_registers")) for e in "ab"]
    sketched = pairs.join(ends[0], "a").join(ends[1], "b")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(batch.column(f"{e}_registers").to_pylist()), np.uint16).reshape(-1, REGISTERS) for e in "ab")
            sizes = [batch.column(f"{e}_size").to_numpy() for e in "ab"]
            fits = possible(one, other, *sizes) & (100 * np.minimum(*sizes) >= SIMILAR_PERCENT * np.maximum(*sizes))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column("a_text"), batch.column("b_text"), strict=True):
                found = []
                for text in (one, other):
                    parts = [shingles(find_words(data, offsets), 1)[1] for _, data, offsets in text_runs(pa.array([text.as_py()], pa.large_string()))]
                    found.append(np.unique(parts[0]))
                common = len(np.intersect1d(*found, assume_unique=True))
                similar.append(100 * common >= SIMILAR_PERCENT * (len(found[0]) + len(found[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    likely = sketched.mapInArrow(estimate, "a long, b long")
    whole = likely.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    return whole.mapInArrow(confirm, "a long, b long")


def rare_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``texts`` (id, text, label) with different labels that could be similar enough.

    With the shingles of every text in one order, rarest first, two similar
    texts share one of the first quarter or so. Passages that many texts
    quote come last in that order and make no pairs.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_runs(batch.column("text")):
                size = len(offsets) - 1
                doc, value = distinct_pairs(*shingles(find_words(data, offsets), size))
                own = [batch.column(c).take(pa.array(doc + first)) for c in ("id", "label")]
                yield pa.record_batch([*own, pa.array(np.bincount(doc, minlength=size)[doc]), pa.array(value.view(np.int64))], ["id", "label", "size", "shingle"])

    rows = saved(texts.select("id", "label", "text").mapInArrow(list_shingles, "id long, label long, size long, shingle long"), "shingles")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    whole = Window.partitionBy("id")
    # Shingles of this text alone come first; they match nothing but take up places.
    alone = F.col("size") - F.count(F.lit(1)).over(whole)
    place = (alone + F.row_number().over(whole.orderBy("texts", "shingle"))).alias("place")
    ranked = rows.join(common, "shingle").select("shingle", "id", "label", "size", place)
    first = saved(ranked.where(100 * (F.col("place") - 1) <= (100 - SIMILAR_PERCENT) * F.col("size")), "rare")
    a, b = first.toDF("shingle", "a", "a_label", "a_size", "a_place"), first.toDF("shingle", "b", "b_label", "b_size", "b_place")
    # What two texts have in common from their first common shingle on must suffice.
    rest = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place")) + 1
    enough = (100 + SIMILAR_PERCENT) * rest >= SIMILAR_PERCENT * (F.col("a_size") + F.col("b_size"))
    return a.join(b, (a["shingle"] == b["shingle"]) & (F.col("a_label") != F.col("b_label")) & (F.col("a") < F.col("b")) & enough).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a, b): id, label. Runs until nothing changes."""
    both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).select(F.col("a").alias("id"), "label")
        lower = labels.union(near).groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("was"))
        onward = labels.toDF("label", "beyond")  # follow the label's own label as well
        stepped = lower.join(onward, "label", "left").select("id", F.least("label", "beyond").alias("label"), (F.col("was") != F.col("label")).alias("moved"))
        stepped = saved(stepped, "labels")
        if stepped.where("moved").isEmpty():
            return stepped.select("id", "label")
        labels = stepped.select("id", "label")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every row of ``docs`` (doc_id, a whole number, and text).

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least 0.75. Returns doc_id, n_shingles, component_id (smallest id
    reachable over links, itself included) and kept (whether that is its own
    id). Texts without words, null ones too, are linked with nothing. Repeated
    rows get equal results. Rows without an id are linked with nothing. An
    empty table gives an empty result.
    """
    found = saved(shingle_sets(docs), "sets")
    usable = found.where("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("set_digest").agg(F.min(F.struct(F.col("doc_id").cast("long").alias("id"), "n_shingles", "registers")).alias("s"))
    sets = saved(sets.select("set_digest", "s.*"), "classes")

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND)))
    )
    banded = sets.select("id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = saved(banded.join(shared, "band"), "bands")
    grouped = saved(members.select("id").distinct(), "grouped")
    texts = docs.join(grouped, docs["doc_id"] == grouped["id"], "left_semi").where("text is not null")
    texts = saved(texts.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min("text").alias("text")), "texts")
    sketches = sets.join(grouped, "id", "left_semi").select("id", "n_shingles", "registers")

    links: list[DataFrame] = []
    labels = grouped.select("id", F.col("id").alias("label"))
    before = math.inf
    while True:
        labelled = members.join(labels, "id")
        counts = labelled.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
        counts = counts.agg(((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where("pairs > 0")
        open_bands = saved(counts, "open")
        left = open_bands.agg(F.sum("pairs")).first()[0]
        if not left:
            break
        labelled = labelled.join(open_bands.select("band"), "band", "left_semi").select("band", "id", "label")
        stars = left <= before / 2
        if stars:
            # The first centre is the smallest id, so most bands of a group of copies agree on it.
            order = F.col("id") if before == math.inf else F.xxhash64("id", F.lit(len(links)))
            centre = F.min(F.struct(order.alias("order"), F.col("id").alias("b"), F.col("label").alias("b_label"))).alias("c")
            pairs = labelled.join(labelled.groupBy("band").agg(centre).select("band", "c.b", "c.b_label"), "band")
            pairs = pairs.where("label <> b_label").select(F.col("id").alias("a"), "b").distinct()
        else:
            pairs = rare_pairs(texts.join(labelled.select("id", "label").distinct(), "id"))
        links.append(saved(linked_pairs(pairs, sketches, texts), "linked"))
        joined = components(reduce(DataFrame.union, links))
        labels = saved(grouped.join(joined, "id", "left").select("id", F.coalesce("label", "id").alias("label")), "labels")
        if not stars:
            break
        before = left

    classes = sets.join(labels, "id", "left").select("set_digest", F.coalesce("label", "id").alias("component_id"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_digest"))
    placed = found.select("doc_id", "n_shingles", own.alias("set_digest")).join(classes, "set_digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``, with all its columns; rows without an id all stay."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(kept, rows["doc.doc_id"].eqNullSafe(kept["id"]))
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    repeats = Window.partitionBy("id", "alone").orderBy(F.lit(0))
    return rows.withColumn("alone", alone).withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("doc.*")
