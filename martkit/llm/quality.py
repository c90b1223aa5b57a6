"""Quality classifier on learned subword embeddings.

Every word, pair of neighbouring words and run of a few characters of a text
is hashed to a row of an embedding table. A document is the mean of its rows,
and a softmax layer turns that mean into the probability of good quality.
Table and layer are learned together from labelled documents by stochastic
gradient descent in numpy. For scoring, the layer is folded into the table,
which leaves one number per row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.words import find_words, mix, text_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_DOCS = 4000  # most labelled documents that one model is fitted on; they are trained on in one task
BUCKETS = 1 << 16
DIMENSIONS = 8
CHARACTER_RUNS = (3, 5)
EPOCHS = 8
BATCH = 32
RATE = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word, word pair and character run, in no set order.

    Letter case and punctuation count. A word equal to the one before it
    gives one and the same pair feature, whatever the word.
    """
    words = find_words(data, offsets)
    docs, hashes = [words.doc], [words.hash]
    pair = words.doc[1:] == words.doc[:-1]
    joined = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])
    joined[words.hash[:-1] == words.hash[1:]] = 1
    docs.append(words.doc[1:][pair])
    hashes.append(joined[pair])
    buckets = [(h >> np.uint64(40)).astype(np.uint32) % np.uint32(BUCKETS) for h in hashes]
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    wide = data.astype(np.uint32)
    for size in CHARACTER_RUNS:
        if len(data) < size:
            continue
        last = len(data) - size + 1
        value = np.full(last, size, dtype=np.uint32)
        for k in range(size):
            value *= np.uint32(0x01000193)
            value ^= wide[k : k + last]
        value *= np.uint32(0x9E3779B1)
        inside = owner[:last] == owner[size - 1 :]
        docs.append(owner[:last][inside])
        buckets.append((value >> np.uint32(16))[inside] % np.uint32(BUCKETS))
    return np.concatenate(docs), np.concatenate(buckets).astype(np.int64)


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Train on texts with labels 0 and 1: (score of each bucket, bias).

    The logit of label 1 is the mean bucket score of a text plus the bias.
    Without labelled texts every score is 0.
    """
    rng = np.random.default_rng(seed)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for _, data, offsets in text_runs(texts):
        doc, bucket = features(data, offsets)
        size = len(offsets) - 1
        keys, counts = np.unique(doc.astype(np.int64) * BUCKETS + bucket, return_counts=True)
        edges = np.searchsorted(keys, np.arange(size + 1) * BUCKETS)
        for i in range(size):
            part = slice(edges[i], edges[i + 1])
            share = counts[part].astype(np.float32)
            rows.append(((keys[part] % BUCKETS).astype(np.int32), share / max(share.sum(), 1.0)))
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps_table, steps_layer, steps_bias = np.full(BUCKETS, 1e-8, np.float32), np.full((DIMENSIONS, 2), 1e-8, np.float32), np.full(2, 1e-8, np.float32)
    target = np.eye(2, dtype=np.float32)[labels.astype(int)]
    usable = np.flatnonzero([len(r[0]) > 0 for r in rows])
    classes = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    importance = (classes.mean() / classes).astype(np.float32)[labels.astype(int)]  # the rarer label counts more
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // BATCH)):
            if not len(batch):
                continue
            index = np.concatenate([rows[i][0] for i in batch])
            share = np.concatenate([rows[i][1] for i in batch])
            sizes = np.array([len(rows[i][0]) for i in batch])
            mean = np.add.reduceat(table[index] * share[:, None], np.cumsum(sizes) - sizes)
            raw = mean @ layer + bias
            odds = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[batch]) * importance[batch, None]
            to_mean = error @ layer.T
            for value, gradient, steps in ((layer, mean.T @ error, steps_layer), (bias, error.sum(axis=0), steps_bias)):
                steps += gradient**2
                value -= RATE * gradient / np.sqrt(steps)
            pull = np.repeat(to_mean, sizes, axis=0) * share[:, None]
            touched, where = np.unique(index, return_inverse=True)
            gradient = np.stack([np.bincount(where, pull[:, k], len(touched)) for k in range(DIMENSIONS)], axis=1).astype(np.float32)
            steps_table[touched] += (gradient**2).mean(axis=1)
            table[touched] -= RATE * gradient / np.sqrt(steps_table[touched])[:, None]
    return (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def logits(texts: pa.Array, scores: np.ndarray, bias: float) -> np.ndarray:
    """Log-odds of label 1 for each text."""
    odds = np.full(len(texts), bias)
    for first, data, offsets in text_runs(texts):
        doc, bucket = features(data, offsets)
        size = len(offsets) - 1
        odds[first : first + size] += np.bincount(doc, scores[bucket], size) / np.maximum(np.bincount(doc, minlength=size), 1)
    return odds


def train(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Fit a model on at most ``most`` labelled documents, chosen by a hash of their ids.

    The fit runs in one task; only the model, of fixed size, comes to the
    driver. Labels other than 0 and 1 and documents without text are left out.
    """
    chosen = labeled_sample(docs, labels, label, most)

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])).sort_by("doc_id")
        scores, bias = fit(rows["text"], rows["label"].to_numpy())
        yield pa.record_batch([[scores.tobytes()], [bias]], ["scores", "bias"])

    model = chosen.repartition(1).mapInArrow(fit_rows, "scores binary, bias double").first()
    if model is None:  # Spark knows that there are no rows and runs no task
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return np.frombuffer(bytes(model["scores"]), np.float32), model["bias"]


def labeled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` documents with their label: doc_id, text, label."""
    usable = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    few = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(few), "doc_id").select(F.col("doc_id").cast("long"), "text", "label").where("text is not null")


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (probability of label 1) for every row of ``docs``.

    A null text counts as empty; an empty text gets the score of the bias
    alone. Repeated rows get equal scores, an empty table an empty result.
    """
    scores, bias = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-logits(batch.column("text"), scores, bias)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score_batches, f"doc_id {kind}, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents of the test fold: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is more likely good than not."""
    scores, bias = model
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(logits(batch.column(text), scores, bias) >= 0))

    return docs.mapInArrow(keep, docs.schema)
