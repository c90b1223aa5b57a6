"""Language-model scores from a subword lattice.

The pieces of an existing vocabulary carry scores. A word's probability is the
sum over all ways to cut it into pieces, each way being the product of its
pieces' probabilities, computed by a forward recursion over the word's bytes in
log space. The vocabulary file only ranks its pieces; their scores start from
those ranks and are fitted to the words of the training texts by two rounds of
expectation maximisation over the same lattice.

Words seen in training also count as whole pieces: absolute discounting gives
them their observed share, less a constant, and the lattice spreads what is
left over all words. The same is done once more within each language,
on top of the common model. Which language a text is in is not told when it is
scored: its probability is the mean over all of them.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.saved import saved
from martkit.llm.words import HASH_BASE, Words, find_words, mix, span_hashes, text_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = "piece_bpe_32k.model"
FITTING_ROUNDS = 2
SMOOTHING = 0.01  # added to every piece's expected count
COMMON_WORDS = 100_000  # most words whose scores go to every task; all others are joined
SCORES_AT_ONCE = 1 << 21  # of texts under languages
RUN_BYTES = 1 << 21


class Pieces(NamedTuple):
    """Log-probabilities of pieces at the start of a word and inside it, and of a word's end.

    ``stem`` has the hashes of all beginnings of pieces, ``whole`` the piece that each of them is, or -1.
    """

    stem: np.ndarray
    whole: np.ndarray
    size: int
    first: np.ndarray
    inner: np.ndarray
    stop: float


def load_pieces(path: str) -> Pieces:
    """Pieces of the vocabulary and all single bytes, scored by rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    mark = "▁"  # begins pieces that start a word
    texts: dict[bytes, list[float]] = {bytes([b]): [1e-6, 1e-6] for b in range(256)}
    for rank in range(model.get_piece_size()):
        piece = model.id_to_piece(rank)
        if model.is_control(rank) or model.is_unknown(rank) or model.is_byte(rank):
            continue
        text = piece.removeprefix(mark).encode()
        if text and mark.encode() not in text:
            texts.setdefault(text, [1e-6, 1e-6])[0 if piece[0] == mark else 1] += 1 / (rank + 100)
    number = {text: k for k, text in enumerate(texts)}
    stems = sorted({text[:k] for text in texts for k in range(1, len(text) + 1)})
    ends = np.cumsum([len(t) for t in stems])
    stem = span_hashes(np.frombuffer(b"".join(stems), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    first, inner = np.array(list(texts.values())).T
    return Pieces(stem, np.array([number.get(t, -1) for t in stems]), len(texts), np.log(first / first.sum()), np.log(inner / inner.sum() / 2), float(np.log(0.5)))


class Lattice(NamedTuple):
    """All pieces found in a list of words, as arcs between the gaps of their bytes.

    Gaps are numbered by depth (bytes before them), then by word, longest word
    first, so those of one depth lie side by side; ``first[d]`` is the first of
    depth d. Arcs are sorted by the gap they start from.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray  # the gap behind each word, in ``order``
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


def find_pieces(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Lattice:
    """Lattice of the words ``data[offsets[i]:offsets[i + 1]]``; none of them is empty."""
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    longest = int(size[0]) if len(size) else 0
    alive = len(size) - np.searchsorted(size[::-1], np.arange(longest + 1))
    first = np.concatenate([[0], np.cumsum(alive)])
    depth = np.repeat(np.arange(longest + 1), alive)
    word = np.arange(len(depth)) - first[depth]
    room = size[word] - depth
    byte = np.zeros(len(depth), dtype=np.uint64)
    inside = room > 0
    byte[inside] = data[(offsets[order[word]] + depth)[inside]].astype(np.uint64) + np.uint64(1)

    index = pd.Index(pieces.stem)
    source, value = np.arange(len(depth)), np.zeros(len(depth), dtype=np.uint64)
    end = source
    arcs = []
    for k in range(longest + 1):  # the first step is needed even without words
        more = np.flatnonzero(room[source] > k)
        if k and not len(more):
            break
        source, end = source[more], end[more]
        value = value[more] + byte[end] * np.uint64(pow(HASH_BASE, k, 1 << 64))
        end = first[depth[end] + 1] + word[end]
        stem = index.get_indexer(mix(value))  # the same as span_hashes gives
        begun = np.flatnonzero(stem >= 0)
        source, end, value, piece = source[begun], end[begun], value[begun], pieces.whole[stem[begun]]
        has = np.flatnonzero(piece >= 0)
        arcs.append((source[has], end[has], piece[has]))
    source, target, piece = (np.concatenate(x) for x in zip(*arcs, strict=True))
    by_source = np.argsort(source, kind="stable")
    return Lattice(order, first, first[size] + np.arange(len(size)), source[by_source], target[by_source], piece[by_source])


def word_scores(data: np.ndarray, offsets: np.ndarray, pieces: Pieces, counts: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each word ``data[offsets[i]:offsets[i + 1]]``, all segmentations summed.

    With ``counts`` (two rows, start and inside, a column for each piece) the
    expected number of uses of each piece is added to it.
    """
    order, first, last, source, target, piece = find_pieces(data, offsets, pieces)
    gaps, words = int(first[-1]), len(order)
    inner = source >= words
    weight = np.where(inner, pieces.inner[piece], pieces.first[piece])

    by_target = np.argsort(target, kind="stable")
    begin, into = source[by_target], weight[by_target]
    edges = np.searchsorted(target[by_target], np.arange(gaps + 1))
    forward = np.zeros(gaps)
    for a, b in zip(first[1:-1], first[2:], strict=True):
        arcs = slice(edges[a], edges[b])  # single bytes are pieces, so every gap is reached
        forward[a:b] = np.logaddexp.reduceat(forward[begin[arcs]] + into[arcs], edges[a:b] - edges[a])
    scores = np.empty(words)
    scores[order] = forward[last] + pieces.stop

    if counts is not None:
        edges = np.searchsorted(source, np.arange(gaps + 1))
        backward = np.zeros(gaps)
        for d in range(len(first) - 3, -1, -1):
            a = first[d]
            b = a + first[d + 2] - first[d + 1]  # words that end at this depth come behind
            arcs = slice(edges[a], edges[b])
            backward[a:b] = np.logaddexp.reduceat(backward[target[arcs]] + weight[arcs], edges[a:b] - edges[a])
        whole = backward[:words][source - first[np.searchsorted(first, source, side="right") - 1]]
        used = np.exp(forward[source] + weight + backward[target] - whole)
        counts[0] += np.bincount(piece[~inner], used[~inner], pieces.size)
        counts[1] += np.bincount(piece[inner], used[inner], pieces.size)
    return scores


def word_texts(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    size = words.end[which] - words.start[which]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[which] - ends + size, size)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[at])))


def language_lists(language: np.ndarray, value: np.ndarray, offsets: np.ndarray, name: str) -> pa.Array:
    """Lists of (language, value), cut at ``offsets``."""
    pairs = pa.StructArray.from_arrays([pa.array(language.astype(np.int32)), pa.array(value)], ["language", name])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)


def list_items(lists: pa.Array, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(list, language, value) of every pair in a column of lists; null lists are empty."""
    size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    pairs = lists.flatten()
    return np.repeat(np.arange(len(lists)), size), pairs.field("language").to_numpy(zero_copy_only=False), pairs.field(name).to_numpy(zero_copy_only=False)


def count_words(docs: DataFrame) -> DataFrame:
    """For every word of ``docs`` (text, training, language): its uses in training texts.

    ``language`` is a number from 1, or 0 if unknown. Returns word, trained,
    and own, a list of (language, trained) for the languages that use it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column("training").to_numpy(zero_copy_only=False)
            language = batch.column("language").to_numpy()
            for first, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
                words = find_words(data, offsets)
                spoken = language[first + words.doc]
                _, which, back = np.unique(words.hash + mix(spoken.astype(np.uint64)), return_index=True, return_inverse=True)
                trained = np.bincount(back, training[first + words.doc], len(which)).astype(np.int64)
                yield pa.record_batch([word_texts(words, which), pa.array(spoken[which]), pa.array(trained)], ["word", "language", "trained"])

    found = docs.select("text", "training", "language").mapInArrow(count, "word string, language int, trained long")
    found = found.groupBy("word", "language").agg(F.sum("trained").alias("trained")).groupBy("word")
    used = F.when((F.col("language") > 0) & (F.col("trained") > 0), F.struct("language", "trained"))
    return found.agg(F.sum("trained").alias("trained"), F.collect_list(used).alias("own"))


def fit_pieces(counts: DataFrame, pieces: Pieces) -> Pieces:
    """Fit the piece scores to the distinct training words of ``counts`` (word, trained)."""
    for _ in range(FITTING_ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            used, words = np.zeros((2, pieces.size)), 0
            for batch in batches:
                for _, data, offsets in text_runs(batch.column("word")):
                    word_scores(data, offsets, pieces, used)
                    words += len(offsets) - 1
            piece = np.arange(pieces.size + 1)
            yield pa.record_batch([pa.array(piece), pa.array(np.append(used[0], 0.0)), pa.array(np.append(used[1], float(words)))], ["piece", "first", "inner"])

        used = counts.where("trained > 0").select("word").mapInArrow(expect, "piece long, first double, inner double")
        rows = used.groupBy("piece").agg(F.sum("first"), F.sum("inner")).orderBy("piece").collect()  # one row for each piece
        if not rows:
            break
        first, inner = np.array([r[1:] for r in rows]).T + SMOOTHING
        pieces = pieces._replace(first=np.log(first[:-1] / first[:-1].sum()), inner=np.log(inner[:-1] / inner.sum()), stop=float(np.log(inner[-1] / inner.sum())))
    return pieces


def score_texts(docs: DataFrame, training: Column, language: Column, tokenizer_dir: str) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those where ``training`` holds.

    ``language`` is only read of training texts. A text's tokens are its words and one end. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under smoothed word counts) and score (log10 probability under
    the lattice model). Null and empty texts consist of the end alone.
    Repeated rows get equal scores. An empty table gives an empty result.
    Without training texts the scores of the vocabulary are used as they are.
    """
    known = [row["l"] for row in docs.where(training & language.isNotNull()).select(language.alias("l")).distinct().orderBy("l").collect()]
    number = F.when(training, F.coalesce(F.array_position(F.lit(known), language), F.lit(0))).otherwise(0) if known else F.lit(0)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), training.alias("training"), number.cast("int").alias("language"))
    counts = saved(count_words(docs), "words")
    words, distinct, stops = np.zeros((3, len(known) + 1))  # uses of words, distinct words and ends of each language
    for row in counts.select(F.inline("own")).groupBy("language").agg(F.sum("trained"), F.count("*")).collect():
        words[row[0]], distinct[row[0]] = row[1:]
    for row in docs.where("training").groupBy("language").count().collect():
        stops[row[0]] = row[1]
    ends = int(stops.sum())
    seen = F.col("trained") > 0
    facts = counts.agg(F.sum("trained"), F.count(F.when(seen, 1)), F.count(F.when(F.col("trained") == 1, 1)), F.count(F.when(F.col("trained") == 2, 1))).first()
    tokens, types = (facts[0] or 0) + ends, facts[1] + (ends > 0)
    discount = facts[2] / max(facts[2] + 2 * facts[3], 1) or 0.5
    # Half a use more for all unseen words and for the end: together the words and the end have probability 1.
    spread = np.log((discount * facts[1] + 0.5) / (tokens + 1))  # probability left for the lattice
    pieces = fit_pieces(counts, load_pieces(os.path.join(tokenizer_dir, VOCABULARY)))
    total = tokens + 0.1 * (types + 1)
    words[0], stops[0] = tokens - ends, ends  # the common model itself
    size = words + stops + 1
    # Probability that each language leaves for other words, over what they have in the common model.
    rest = np.log((discount * distinct + 0.5) / size) - np.log((words[0] + 0.5) / size[0])
    rest[0] = 0.0
    end_scores = np.log10((stops + 0.5) / size)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained = batch.column("trained").to_numpy()
            lattice = np.concatenate([word_scores(data, offsets, pieces) for _, data, offsets in text_runs(batch.column("word"))] or [np.zeros(0)])
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(np.maximum(trained - discount, 0) / (tokens + 1)), spread + lattice)
                word, spoken, uses = list_items(batch.column("own"), "trained")
                whole = np.log(np.maximum(uses - discount, 0) / size[spoken])
            gain = np.logaddexp(whole - rest[spoken] - score[word], 0.0) / np.log(10)  # over a word that the language doesn't use
            own = language_lists(spoken, gain, np.searchsorted(word, np.arange(len(trained) + 1)), "gain")
            columns = [batch.column("word"), batch.column("trained"), pa.array(np.log10((trained + 0.1) / total)), pa.array(score / np.log(10)), own]
            yield pa.record_batch(columns, ["word", "trained", "base", "score", "own"])

    scores = "base double, score double, own array<struct<language:int,gain:double>>"
    scored = saved(counts.mapInArrow(score_words, f"word string, trained long, {scores}"), "scored-words")
    # Words from some count upwards: sorting for an exact number would send that many from each task to the driver.
    level = F.floor(8 * F.log2("trained"))
    levels = scored.where(seen).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a few hundred rows at most
    fitting = [row["level"] for row, words in zip(levels, accumulate(row["count"] for row in levels), strict=True) if words <= COMMON_WORDS]
    common = scored.where(seen & (level >= fitting[-1]) if fitting else F.lit(False)).toArrow()
    text = common["word"].combine_chunks()
    runs = [span_hashes(data, offsets[:-1], offsets[1:]) for _, data, offsets in text_runs(text, RUN_BYTES)]
    name = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
    order = np.argsort(name)
    name, table = np.append(name[order], np.uint64(0)), np.column_stack([common["base"].to_numpy(), common["score"].to_numpy()])[order]
    word, spoken, gain = list_items(common["own"].combine_chunks().take(pa.array(order)), "gain")
    edges = np.searchsorted(word, np.arange(len(order) + 1))
    end_base = float(np.log10((ends + 0.1) / total))

    def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text with the sums of its common words, and one for each other word in it."""
        names = ["row", "doc_id", "word", "tokens", "known", "base", "score", "own"]
        for batch in batches:
            for first, data, offsets in text_runs(batch.column("text")):
                size = len(offsets) - 1
                words = find_words(data, offsets)
                found = np.searchsorted(name[:-1], words.hash)
                has = (name[found] == words.hash) & (found < len(name) - 1)
                doc, found = words.doc[has], found[has]
                sums = [np.bincount(doc, table[found, k], size).astype(np.float64) for k in range(2)]  # whole numbers if nothing is found
                uses = edges[found + 1] - edges[found]
                at = np.arange(uses.sum()) + np.repeat(edges[found] - np.cumsum(uses) + uses, uses)
                pair, back = np.unique(np.repeat(doc, uses) * len(rest) + spoken[at], return_inverse=True)
                gains = language_lists(pair % len(rest), np.bincount(back, gain[at], len(pair)).astype(np.float64), np.searchsorted(pair, np.arange(size + 1) * len(rest)), "gain")
                own = batch.select(["row", "doc_id"]).slice(first, size)
                counts = [np.bincount(words.doc, minlength=size), np.bincount(doc, minlength=size)]
                yield pa.record_batch([*own.columns, pa.nulls(size, pa.string()), *map(pa.array, [*counts, *sums]), gains], names)
                rare = np.flatnonzero(~has)
                nothing = [pa.nulls(len(rare), t) for t in [pa.int64()] * 2 + [pa.float64()] * 2 + [gains.type]]
                yield pa.record_batch([*own.take(pa.array(words.doc[rare])).columns, word_texts(words, rare), *nothing], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    parts = numbered.mapInArrow(score_common, f"row long, doc_id {kind}, word string, tokens long, known long, {scores}")
    parts = saved(parts, "text-parts")
    rare = parts.where("word is not null").select("row", "word").join(scored, "word").groupBy("row")
    sums = [F.sum(c).alias(f"rare_{c}") for c in ("base", "score")]
    rare = rare.agg(F.count(F.when(seen, 1)).alias("rare_known"), *sums, F.flatten(F.collect_list("own")).alias("rare_own"))
    whole = parts.where("word is null").join(rare, "row", "left").fillna(0, ["rare_known", "rare_base", "rare_score"])

    def mean_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the mean probability over all languages and the common model in place of the common score."""
        step = max(1, SCORES_AT_ONCE // len(rest))
        for batch in batches:
            for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                logs = part.column("score").to_numpy()[:, None] + part.column("tokens").to_numpy()[:, None] * rest / np.log(10) + end_scores
                for column in ("own", "rare_own"):
                    text, spoken, gain = list_items(part.column(column), "gain")
                    logs += np.bincount(text * len(rest) + spoken, gain, logs.size).reshape(logs.shape)
                best = logs.max(axis=1)
                score = best + np.log10(np.mean(10 ** (logs - best[:, None]), axis=1))
                yield pa.record_batch([*part.select(["doc_id", "tokens", "known", "base"]).columns, pa.array(score)], ["doc_id", "tokens", "known", "base", "score"])

    both = [(F.col(c) + F.col(f"rare_{c}")).alias(c) for c in ("known", "base", "score")]
    whole = whole.select("doc_id", "tokens", *both, "own", "rare_own").mapInArrow(mean_scores, f"doc_id {kind}, tokens long, known long, base double, score double")
    return whole.select(
        "doc_id",
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        "score",
    )
