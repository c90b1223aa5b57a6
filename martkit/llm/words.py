"""Words and word shingles of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return, with A-Z in lower case. Words never cross documents. Hashes
are 64-bit: a polynomial over the word's bytes, then a finalising mix, so the
same word has the same hash in every task and run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 17  # texts are worked on in runs of about this size; a longer text is a run of its own
SHINGLE_WORDS = 5
HASH_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: list[np.ndarray] = []
_LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], dtype=np.uint8)
_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


class Words(NamedTuple):
    """Words of a run of texts: byte positions in ``data``, the text each lies in, and hashes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 to at least ``size``; kept for later runs of texts."""
    if _POWERS and len(_POWERS[0]) > size:
        return _POWERS[0], _POWERS[1]
    inverse = pow(HASH_BASE, -1, 1 << 64)
    tables = []
    for base in (HASH_BASE, inverse):
        table = np.full(size + 1, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    _POWERS[:] = tables
    return tables[0], tables[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range ``data[start:end]``."""
    powers, inverses = _powers(1 << max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def text_runs(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts: (index of the first, bytes, offsets from 0).

    A run has about ``size`` bytes, or is one longer text. Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, hashed: bool = True) -> Words:
    """All words of a run of texts, in text order."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_BLANK[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, doc, span_hashes(data, start, end) if hashed else np.zeros(0, np.uint64))


def shingles(words: Words, docs: int, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words, repeats included.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    count = np.bincount(words.doc, minlength=docs)
    first = np.cumsum(count) - count
    total = len(words.hash)
    rolled = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        rolled[: total - k] += words.hash[k:] * np.uint64(pow(HASH_BASE, k + 1, 1 << 64)) if k < total else np.uint64(0)
    rank = np.arange(total) - first[words.doc]
    full = rank + size <= count[words.doc]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        whole[has] += words.hash[first[short[has]] + k] * np.uint64(pow(HASH_BASE, k + 1, 1 << 64))
    whole += count[short].astype(np.uint64)  # tells a short text from the same words with more behind them
    doc = np.concatenate([words.doc[full], short])
    value = mix(np.concatenate([rolled[full], whole]))
    if len(short):
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
    return doc, value


def distinct_pairs(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (text index, value) once, sorted by both; ``doc`` must be ascending."""
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    keep = np.ones(len(doc), dtype=bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[keep], value[keep]
