"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once. The hash picks one of 256
bins and a value; a bin keeps its smallest value. A bin that stays empty takes
the value of the first filled bin in a random order of its own (optimal
densification). The low 8 bits of each bin are stored. Two fingerprints agree
in a bin if the shingle sets do, or by chance in 1 of 256; the likeness is the
share of equal bins corrected for that chance, and estimates the Jaccard
similarity of the shingle sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from martkit.llm.words import find_words, mix, shingles, text_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 256  # 8 bits of the hash choose the bin
BITS = 8  # low bits kept of each bin


def _probe_ranks() -> np.ndarray:
    """For each bin, the rank of every bin in its own random order; itself first."""
    place = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    order = mix(place + np.uint64(1))
    np.fill_diagonal(order, 0)
    return order.argsort(axis=1).argsort(axis=1).astype(np.uint8)


PROBE_RANKS = _probe_ranks()


def fingerprints(texts: pa.Array) -> list[bytes]:
    """Fingerprint of each text; b"" for texts without words."""
    prints: list[bytes] = []
    for _, data, offsets in text_runs(texts):
        docs = len(offsets) - 1
        doc, value = shingles(find_words(data, offsets), docs)
        least = np.full(docs * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, doc * BINS + (value >> np.uint64(56)).astype(np.int64), value << np.uint64(8))
        least = least.reshape(docs, BINS)
        filled = least != np.iinfo(np.uint64).max
        low = (mix(least) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        for row, has in zip(low, filled, strict=True):
            if not has.all():
                bins = np.flatnonzero(has)
                row = row[bins[PROBE_RANKS[:, bins].argmin(axis=1)]] if len(bins) else row[:0]
            prints.append(row.tobytes())
    return prints


def likeness(one: bytes, other: bytes) -> float:
    """Estimated Jaccard similarity, 0 to 1; texts without words are like each other only."""
    if not one or not other:
        return float(one == other)
    equal = float(np.mean(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)))
    chance = 1 / (1 << BITS)
    return max(0.0, (equal - chance) / (1 - chance))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every row of ``docs`` (doc_id, text).

    Equal texts have equal fingerprints. Null texts and texts without words
    have an empty one; an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p.hex() for p in fingerprints(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, fingerprint string")
