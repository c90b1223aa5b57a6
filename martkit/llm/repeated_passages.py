"""Remove passages that occurred before, by positions sampled by content.

A byte goes if a string of 100 bytes that covers it also starts earlier in the
corpus. Sorting every suffix to find such strings moves many times the corpus.
Here only sampled positions are compared. The smallest hash in a string chooses
its sample, so any two equal strings of 100 bytes are sampled at the same offset.

1. Sample: of the 32-byte strings inside each 100-byte window, the one with the
   smallest hash. Neighbouring windows mostly share it, so about one position
   in 35 is sampled, and equal windows have equal samples.
2. Name: the windows of one sampled position form a segment. Segments are
   sorted by the names (hashes) of the sampled string and of the whole segment.
   A segment whose name occurred earlier is repeated as a whole.
3. Merge: only segments that share a sampled string with a different segment
   can hold further repeats. Their own bytes are sorted by sampled string and
   position, and every window is compared with the earlier ones beside it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.saved import saved
from martkit.llm.words import span_hashes, text_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 100
SAMPLED = 32


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of a run of texts: (text, first window, last window, name of the sample, name of the segment).

    Windows are named by their first byte in ``data``. Texts shorter than a
    window have none.
    """
    count = len(data) - WINDOW + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    start = np.arange(len(data) - SAMPLED + 1)
    name = span_hashes(data, start, start + SAMPLED)
    least, at, covered, choices = name, start, 1, WINDOW - SAMPLED + 1
    while covered < choices:  # the smallest of 1, 2, 4 ... neighbours, the leftmost if equal
        step = min(covered, choices - covered)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        covered += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = np.flatnonzero(owner[:count] == owner[WINDOW - 1 :])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    chosen = at[windows]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = windows[new]
    last = windows[np.append(np.flatnonzero(new)[1:] - 1, len(windows) - 1)]
    return owner[first], first, last, name[at[first]], span_hashes(data, first, last + WINDOW)


def later_copies(doc: np.ndarray, first: np.ndarray, sample: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether an equal segment starts earlier, in a smaller document or before in the same one."""
    order = np.lexsort((first, doc, name, sample))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (sample[order][1:] != sample[order][:-1]) | (name[order][1:] != name[order][:-1])
    earliest = order[new][np.cumsum(new) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (doc[order] != doc[earliest]) | (first[order] != first[earliest])
    return later


def removed_spans(docs: DataFrame) -> DataFrame:
    """Repeated windows of ``docs`` (doc_id, text) as ranges: doc_id, first and last start byte.

    A passage may occur in a large share of all documents. Of equal segments
    in one batch only the earliest has to meet those of other batches; the
    others are known to be repeats and are dealt out by their own place.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = []
            for index, data, offsets in text_runs(batch.column("text")):
                doc, first, last, sample, name = segments(data, offsets)
                runs.append((doc + index, first - offsets[doc], (last - first).astype(np.int32), sample, name))
            row, first, more, sample, name = (np.concatenate(column) for column in zip(*runs))
            rank = np.unique(batch.column("doc_id").to_numpy(zero_copy_only=False), return_inverse=True)[1]
            known = later_copies(rank[row], first, sample, name)
            columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (first, more, sample.view(np.int64), name.view(np.int64), known))]
            yield pa.record_batch(columns, ["doc_id", "first", "more", "sample", "name", "known"])

    found = docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, first long, more int, sample long, name long, known boolean")
    found = found.withColumn("sample", F.when(F.col("known"), F.xxhash64("doc_id", "first")).otherwise(F.col("sample"))).repartition("sample")
    same, beside = Window.partitionBy("sample", "name"), Window.partitionBy("sample")
    place = F.struct("doc_id", "first")
    named = found.select(
        "*", (F.col("known") | (place > F.min(place).over(same))).alias("whole"), (F.min("name").over(beside) != F.max("name").over(beside)).alias("mixed")
    )
    marks = saved(named.where("whole or mixed").select("doc_id", "first", "more", "sample", "whole"), "segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, samples, starts, parts = [], [], [], []
            for i, (text, marked) in enumerate(zip(batch.column("text"), batch.column("marked"), strict=True)):
                data = text.as_py().encode()
                for mark in marked.as_py():
                    ids.append(i)
                    samples.append(mark["sample"])
                    starts.append(mark["first"])
                    parts.append(data[mark["first"] : mark["first"] + mark["more"] + WINDOW])
            columns = [pa.array(samples, pa.int64()), batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())]
            yield pa.record_batch(columns, ["sample", "doc_id", "first", "bytes"])

    mixed = marks.where("not whole").groupBy("doc_id").agg(F.collect_set(F.struct("first", "more", "sample")).alias("marked"))
    pieces = docs.select("doc_id", "text").join(mixed, "doc_id").select("doc_id", "text", "marked").mapInArrow(cut, f"sample long, doc_id {kind}, first long, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, np.zeros(0, np.uint64)  # windows of the last sample that came earlier
        last = None
        for batch in batches:
            # Rows of one document bring the same pieces, which then follow one another.
            places = list(zip(*(batch.column(c).to_pylist() for c in ("sample", "doc_id", "first"))))
            batch = batch.filter(pa.array([a != b for a, b in zip(places, [last, *places])], pa.bool_()))
            if not batch.num_rows:
                continue
            last = places[-1]
            sample, start = batch.column("sample").to_numpy(), batch.column("first").to_numpy()
            row, window = [], []
            name = []
            for index, data, offsets in text_runs(batch.column("bytes")):
                count = np.diff(offsets) - WINDOW + 1
                piece = np.repeat(np.arange(len(count)), count)
                inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
                at = offsets[piece] + inside
                row.append(piece + index)
                window.append(inside)
                name.append(span_hashes(data, at, at + WINDOW))
            row, window, name = np.concatenate(row), np.concatenate(window), np.concatenate(name)
            _, earliest = np.unique(name, return_index=True)
            repeated = np.ones(len(name), dtype=bool)
            repeated[earliest] = False
            if sample[0] == current:
                repeated |= (sample[row] == current) & np.isin(name, seen)
            else:
                seen = seen[:0]
            if sample[-1] != current:
                seen = seen[:0]
            current = sample[-1]
            seen = np.union1d(seen, name[sample[row] == current])
            row, window = row[repeated], window[repeated]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)
            opens = np.flatnonzero(new)
            closes = np.append(opens[1:] - 1, len(row) - 1)[: len(opens)]
            columns = [batch.column("doc_id").take(pa.array(row[opens])), pa.array(start[row[opens]] + window[opens]), pa.array(start[row[opens]] + window[closes])]
            yield pa.record_batch(columns, ["doc_id", "first", "last"])

    ordered = pieces.repartition("sample").sortWithinPartitions("sample", "doc_id", "first")
    partly = ordered.mapInArrow(compare, f"doc_id {kind}, first long, last long")
    return marks.where("whole").select("doc_id", "first", (F.col("first") + F.col("more")).alias("last")).union(partly)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of every text of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans, spans (first byte and length
    of each removed run) and kept_sha256 of the remaining bytes. Null texts
    count as empty. Rows with the same doc_id are taken for the same document
    and get equal results. Rows without an id stay whole. An empty table gives
    an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = removed_spans(docs.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                data = (text.as_py() or "").encode()
                runs: list[list[int]] = []
                for first, last in sorted((f["first"], f["last"] + WINDOW) for f in found.as_py() or []):
                    if runs and first <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], last)
                    else:
                        runs.append([first, last])
                kept, at = hashlib.sha256(), 0
                for first, last in runs:
                    kept.update(data[at:first])
                    at = last
                kept.update(data[at:])
                cuts = [{"start": a, "length": b - a} for a, b in runs]
                results.append((len(data), sum(b - a for a, b in runs), len(runs), kept.hexdigest(), cuts))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            columns = [pa.array([r[k] for r in results], t) for k, t in enumerate(types)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "found")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: bigint, length: bigint>>")
