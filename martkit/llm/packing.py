"""Pack tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, with the shorter
rest in front; all others stay whole. How pieces share sequences depends only
on how many there are of each length, so the plan is made from that table
(one row per length, never more than the sequence length) and then applied to
the pieces in parallel:

- Of pieces longer than a third of a sequence at most two fit together. They
  are matched greedily: the longest takes the longest partner that still fits.
- Shorter pieces, longest first, go to the smallest gap that holds them.
"""

from __future__ import annotations

import base64
import json
import os
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.sequence import sequence_numbers
from martkit.llm.saved import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED = "byte_bpe_50k.json"  # lists the tokens that are whole ids wherever their text occurs
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000  # per task
NUMBERING_BUCKETS = 256  # pieces of one length are numbered in so many tasks


class _Whole(Exception):
    """The text has neighbouring white space, so it can't be encoded word by word."""


def encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """Encoder of whole texts to ids, as little-endian unsigned 32-bit numbers.

    No token reaches over a single space between two other characters except
    as its first character. Texts are therefore encoded word by word, and the
    ids of words are kept for later texts.
    """
    with open(os.path.join(tokenizer_dir, ADDED), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> bytes:
        ids = encoding.encode(text, allowed_special="all") if any(content in text for content in added) else encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    class Spaced(dict):
        def __missing__(self, word: str) -> bytes:
            if not word or word[0].isspace() or word[-1].isspace():
                raise _Whole
            if len(self) >= CACHED_WORDS:
                self.clear()
            ids = self[word] = encode(" " + word)
            return ids

    spaced = Spaced()

    def encode_text(text: str) -> bytes:
        first, *others = text.split(" ")
        if not others or not first or first[-1].isspace():
            return encode(text)
        try:
            return encode(first) + b"".join(map(spaced.__getitem__, others))
        except _Whole:
            return encode(text)

    return encode_text


def cut_points(length: int, most: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after the shorter rest."""
    rest = length % most
    return [(0, rest)] * (rest > 0) + [(start, most) for start in range(rest, length, most)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them: doc_id, piece, start, length, ids_crc32.

    The end id follows each document, so null and empty texts have one token.
    ``with_ids`` adds the piece's token ids. The folder with the vocabulary
    must exist on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            row: list[int] = []
            found: list[tuple] = []
            ids_of: list[np.ndarray] = []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut_points(len(ids) // 4, most)):
                    part = ids[4 * start : 4 * (start + length)]
                    row.append(i)
                    found.append((piece, start, length, zlib.crc32(part)))
                    if with_ids:
                        ids_of.append(np.frombuffer(part, "<u4").astype(np.int32))
            piece, start, length, crc = np.array(found, dtype=np.int64).reshape(-1, 4).T
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), piece.astype(np.int32), start, length, crc]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids_of, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Place all pieces, given how many there are of each length.

    Returns rows (length, first, pieces, sequence, offset): of the pieces of
    that length, numbered from 0, those from ``first`` on go to as many
    sequences from number ``sequence`` on, each at ``offset``.
    """
    left = dict(counts)
    placed: list[tuple[int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]  # by free tokens: (first sequence, sequences)
    opened = 0

    def place(length: int, sequences: int, sequence: int, offset: int) -> None:
        placed.append((length, counts[length] - left[length], sequences, sequence, offset))
        left[length] -= sequences

    large = sorted((n for n in counts if 3 * n > most), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= most - length and left[n] > (n == length)), None)
            number = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, number, opened, 0)
            if partner is not None:
                place(partner, number, opened, length)
            gaps[most - length - (partner or 0)].append((opened, number))
            opened += number
    for length in sorted((n for n in counts if 3 * n <= most), reverse=True):
        while left[length]:
            gap = next((g for g in range(length, most) if gaps[g]), most)
            if gap == most:
                number = -(-left[length] // (most // length))
                gaps[most].append((opened, number))
                opened += number
            sequence, number = gaps[gap].pop()
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            for k in range(each):
                place(length, filled, sequence, most - gap + k * length)
            gaps[gap - each * length].append((sequence, filled))
            if filled < number:
                gaps[gap].append((sequence + filled, number - filled))
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to the pieces of :func:`token_pieces`.

    Every sequence is filled from offset 0 without gaps and holds at most
    ``most`` tokens. Repeated rows are pieces of their own; an empty table
    gives an empty result.
    """
    pieces = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, most)
    key = (plan[:, 0] << 44) + plan[:, 1]
    order = np.argsort(key, kind="stable")
    key, plan = key[order], plan[order]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + number, side="right") - 1
            others = batch.drop_columns(["_number", "_row"])
            added = [pa.array(plan[at, 3] + number - plan[at, 1]), pa.array(plan[at, 4])]
            yield pa.record_batch([*others.columns, *added], [*others.schema.names, "sequence_id", "offset"])

    bucket = F.pmod(F.xxhash64("_row"), F.lit(NUMBERING_BUCKETS))
    numbered = sequence_numbers(pieces, "_number", [bucket], [F.col("_row")], ["length"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_row")
    return numbered.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")
