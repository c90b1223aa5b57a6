"""Toxicity by multiple-instance learning.

Labels belong to documents, but offence sits in sentences. Each sentence gets
a probability from the sum of its words' weights; a document is toxic unless
all of its sentences are clean (noisy-or). The word weights are learned from
document labels through that formula, so the same model that scores documents
also points at the sentences at fault.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.quality import labeled_sample
from martkit.llm.words import span_hashes, text_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_DOCS = 12000  # most labelled documents that one model is fitted on; they are trained on in one task
BUCKETS = 1 << 18
EPOCHS = 12
BATCH = 64
PREFIXES = (4, 5, 6)  # bytes; beginnings of words are features too, as insults come with many endings
RATE = 0.2
SHRINK = 2e-4  # pulls weights of words that decide nothing to 0
START_BIAS = -6.0
OFFENDING = 0.5  # sentences at least this likely are reported


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters by byte (0: not part of a word), and the bytes that end a sentence."""
    letters = np.zeros(256, dtype=np.uint8)
    letters[97:123] = letters[65:91] = np.arange(97, 123)
    letters[128:] = np.arange(128, 256)
    ends = np.zeros(256, dtype=bool)
    ends[[ord(c) for c in ".!?\n"]] = True
    return letters, ends


def sentence_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and their beginnings: (bucket, sentence) of each, and (text, first byte) of each sentence.

    A word is a run of letters, in lower case (A-Z only). Sentences end at a full stop,
    exclamation or question mark, line feed or the end of the text.
    """
    letters, ends = _tables()
    lower = letters[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = lower > 0
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges], closes[edges - 1] = inside[1:-1][edges], inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(ends[data]) + 1]))
    first = first[first < len(data)]
    sentence = np.searchsorted(first, start, side="right") - 1
    buckets, sentences = [span_hashes(lower, start, end)], [sentence]
    for size in PREFIXES:
        longer = end - start > size
        buckets.append(span_hashes(lower, start[longer], start[longer] + size) + np.uint64(size << 46))
        sentences.append(sentence[longer])
    sentence = np.concatenate(sentences)
    order = np.argsort(sentence, kind="stable")
    bucket = (np.concatenate(buckets)[order] >> np.uint64(46)).astype(np.int64)
    sentence = sentence[order]
    return bucket, sentence, np.searchsorted(offsets, first, side="right") - 1, first


def _log_clean(logit: np.ndarray) -> np.ndarray:
    """log of the probability that a sentence is clean."""
    return -np.logaddexp(0.0, logit)


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Learn word weights and the sentence bias from document labels."""
    rng = np.random.default_rng(seed)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for _, data, offsets in text_runs(texts):
        bucket, sentence, doc, _ = sentence_words(data, offsets)
        owner = doc[sentence]
        edges = np.searchsorted(owner, np.arange(len(offsets)))
        rows += [(bucket[a:b], sentence[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    weights, steps = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    bias, bias_steps = START_BIAS, 1e-6
    usable = np.flatnonzero([len(r[0]) > 0 for r in rows])
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // BATCH)):
            if not len(batch):
                continue
            bucket = np.concatenate([rows[i][0] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            marks = np.concatenate([rows[i][1] for i in batch])
            new = np.ones(len(marks), dtype=bool)
            new[1:] = (marks[1:] != marks[:-1]) | (doc[1:] != doc[:-1])
            sentence = np.cumsum(new) - 1
            owner = doc[new]
            logit = np.bincount(sentence, weights[bucket]) + bias
            clean = np.bincount(owner, _log_clean(logit), len(batch))
            toxic = np.maximum(-np.expm1(clean), 1e-9)
            # d(log-likelihood) / d(sentence logit): p * (1 - P) / P for toxic documents, -p for clean ones
            chance = np.exp(-np.logaddexp(0.0, -logit))
            slope = chance * np.where(labels[batch] == 1, (1 - toxic) / toxic, -1.0)[owner]
            touched, where = np.unique(bucket, return_inverse=True)
            gradient = np.bincount(where, slope[sentence], len(touched))
            steps[touched] += gradient**2
            moved = weights[touched] + RATE * gradient / np.sqrt(steps[touched])
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - SHRINK * RATE / np.sqrt(steps[touched]), 0)
            bias_steps += slope.sum() ** 2
            bias += RATE * slope.sum() / np.sqrt(bias_steps)
    return weights.astype(np.float32), float(bias)


def train(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Fit a model on at most ``most`` labelled documents, chosen by a hash of their ids, in one task."""

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])).sort_by("doc_id")
        weights, bias = fit(rows["text"], rows["label"].to_numpy())
        yield pa.record_batch([[weights.tobytes()], [bias]], ["weights", "bias"])

    chosen = labeled_sample(docs, labels, label, most)
    model = chosen.repartition(1).mapInArrow(fit_rows, "weights binary, bias double").first()
    if model is None:  # Spark knows that there are no rows and runs no task
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return np.frombuffer(bytes(model["weights"]), np.float32), model["bias"]


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, score (probability that the text is toxic) and its offending sentences, for every row.

    ``sentences`` lists (start byte, text, score) of each sentence with a
    score of at least :data:`OFFENDING`. Null and empty texts have no
    sentence and score 0. Repeated rows get equal results, an empty table an
    empty result.
    """
    weights, bias = model
    spans = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("score", pa.float64())]))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.zeros(batch.num_rows)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, data, offsets in text_runs(batch.column("text")):
                bucket, sentence, doc, start = sentence_words(data, offsets)
                if not len(bucket):
                    continue
                logit = np.bincount(sentence, weights[bucket], len(start)) + bias
                logit[np.bincount(sentence, minlength=len(start)) == 0] = -np.inf
                clean[first : first + len(offsets) - 1] += np.bincount(doc, _log_clean(logit), len(offsets) - 1)
                ends = np.append(start[1:], len(data))
                for k in np.flatnonzero(logit >= np.log(OFFENDING / (1 - OFFENDING))):
                    text = data[start[k] : min(ends[k], offsets[doc[k] + 1])].tobytes().decode("utf-8", "replace")
                    found[first + doc[k]].append({"start": int(start[k] - offsets[doc[k]]), "text": text.strip(), "score": float(1 / (1 + np.exp(-logit[k])))})
            yield pa.record_batch([batch.column("doc_id"), pa.array(-np.expm1(clean)), pa.array(found, spans)], ["doc_id", "score", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score_batches, f"doc_id {kind}, score double, sentences array<struct<start: bigint, text: string, score: double>>"
    )
