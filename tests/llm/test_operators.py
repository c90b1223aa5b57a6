"""Text operators on small made-up documents, against plain Python versions."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import exact_dedup, fingerprints, lattice_model, main_text, mixing, near_dedup, packing, quality, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, label_of string"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, odd white space and one long word."""
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (1, 3, 5, 40, 80, 200, 900)]
    passage = sentence(rng, 60)
    near = texts[5].split(" ")
    near[20] = "changed"
    texts += [texts[4], "  " + texts[4].replace(" ", "\t \n"), " ".join(near), "Äé " + passage + " x", "y\n" + passage + "ß", passage + passage]
    texts += ["", None, " \n", "z" * 5000, texts[0].upper(), "Ünï cödé"]
    return [(i * 3, t, "en" if i % 3 else None, "s0" if i % 2 else "s1", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_duplicates(docs, rows):
    found = by_id(exact_dedup.mark_duplicates(docs))
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_leave_one(docs):
    left = exact_dedup.drop_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert left.count() == exact_dedup.drop_duplicates(docs).count()
    near = near_dedup.drop_near_duplicates(docs.union(docs))
    assert near.count() == near.select("doc_id").distinct().count() == near_dedup.drop_near_duplicates(docs).count()


def test_near_duplicates(docs, rows):
    sets, root = {}, {}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        root[i] = i
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    for i, r in by_id(near_dedup.near_duplicates(docs)).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), root[i], root[i] == i)


def test_repeated_passages(docs, rows):
    seen = set()
    found = by_id(repeated_passages.remove_repeated(docs))
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"x" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (sum(map(bool, gone)), len(re.findall(b"x+", bytes(gone))))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert found[36]["n_removed"] > 100


def jaccard(one, other):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (one.lower().split(), other.lower().split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_fingerprints(docs, rows):
    found = by_id(fingerprints.fingerprint_documents(docs))
    prints = {i: bytes.fromhex(r["fingerprint"]) for i, r in found.items()}
    texts = [(i, text) for i, text, *_ in rows if (text or "").split()]
    for i, one in texts:
        for k, other in texts:
            assert abs(fingerprints.likeness(prints[i], prints[k]) - jaccard(one, other)) < 0.13
            assert (prints[i] == prints[k]) or one.lower().split() != other.lower().split()
    assert {prints[i] for i, text, *_ in rows if not (text or "").split()} == {b""}


def test_packing(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(packing.token_pieces(docs, folder, with_ids=True)).collect()
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(ids[p["doc_id"]])
        ids[p["doc_id"]] += p["ids"]
    assert ids == {i: [*exact.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in rows}
    places = collections.defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 1024


def test_added_tokens_are_whole_ids():
    """Made-up texts."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.encoder(folder)
    for text in ("one <|endoftext|>", "<|endoftext|> two", "a<|endoftext|>b  c", "x <|endoftext|><|endoftext|> y\n", "no <|endoftext"):
        assert np.frombuffer(encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing_plan_uses_few_sequences():
    counts = {n: 1 + (n * 7919) % 50 for n in range(1, 1025)}
    plan = packing.plan_sequences(counts)
    assert sum(plan[:, 2]) == sum(counts.values())
    least = -(-sum(n * c for n, c in counts.items()) // 1024)
    assert plan[:, 3].max() + 1 <= max((plan[:, 3] + plan[:, 2]).max(), least)
    assert (plan[:, 3] + plan[:, 2]).max() <= 1.02 * least


def test_lattice_sums_all_segmentations():
    pieces = lattice_model.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], lattice_model.VOCABULARY))
    known = dict(zip(pieces.stem.tolist(), pieces.whole.tolist()))

    def total(word, first=True):
        if not word:
            return np.exp(pieces.stop)
        value = 0.0
        for size in range(1, len(word) + 1):
            data = np.frombuffer(word[:size], np.uint8)
            at = known.get(int(lattice_model.span_hashes(data, np.array([0]), np.array([size]))[0]))
            if at is not None and at >= 0:
                value += np.exp((pieces.first if first else pieces.inner)[at]) * total(word[size:], False)
        return value

    long = np.frombuffer(b"international", np.uint8)
    assert known[int(lattice_model.span_hashes(long, np.array([0]), np.array([len(long)]))[0])] >= 0
    words = [b"a", b"there", "größer".encode(), b"the", b"there"]
    data, offsets = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    used = np.zeros((2, pieces.size))
    assert np.allclose(lattice_model.word_scores(data, offsets, pieces, used), [np.log(total(word)) for word in words])
    assert np.isclose(used[0].sum(), len(words))  # every segmentation has one piece at the start


def test_lattice_scores(docs, rows):
    found = by_id(lattice_model.score_texts(docs, F.col("doc_id") % 2 == 0, F.col("lang"), os.environ["TOKENIZER_DIR"]))
    counts = collections.Counter()
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), "\n"] for i, t, *_ in rows}
    for i, words in tokens.items():
        counts.update(words if i % 2 == 0 else [])
    size = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), size)
        assert np.isclose(found[i]["base_score"], base) and found[i]["score"] < 0


def test_lattice_scores_know_every_language(spark):
    """Twelve made-up languages with words of their own; each has one text that isn't learned from."""
    rows = []
    for k in range(12):
        words = [f"{'abcdefghijkl'[k]}{a}{b}" for a in "aeiou" for b in "nrst"]
        rows += [(100 * k + i, " ".join(words), f"l{k}") for i in range(10)]
    scores = lattice_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 100 > 0, F.col("lang"), os.environ["TOKENIZER_DIR"])
    found = [r["score"] for r in scores.where("doc_id % 100 = 0").collect()]
    assert len(found) == 12 and max(found) - min(found) < 2


def test_quality_and_toxicity_on_held_out_documents(spark):
    """Made-up texts: shouting stands for poor quality, one invented insult for toxic text."""
    rng = random.Random(7)
    texts = [". ".join(sentence(rng, 8) for _ in range(6)) for _ in range(2600)]
    bad = np.array([i % 4 == 0 for i in range(2600)])
    loud = pa.array([t.upper() + "!!" if b else t for t, b in zip(texts, bad)])
    scores, bias = quality.fit(loud[:400], ~bad[:400])
    assert ((quality.logits(loud[2400:], scores, bias) >= 0) == ~bad[2400:]).mean() > 0.95
    rude = pa.array([t.replace(". ", ". snorkface ", 1) if b else t for t, b in zip(texts, bad)])
    model = toxicity.fit(rude[:2400], bad[:2400])
    found = by_id(toxicity.score_documents(spark.createDataFrame(list(enumerate(rude[2400:].to_pylist())), "doc_id long, text string"), model))
    assert np.mean([(found[i]["score"] >= 0.5) == b for i, b in enumerate(bad[2400:])]) > 0.95
    assert all("snorkface" in s["text"] for r in found.values() for s in r["sentences"] if s["score"] > 0.9)


def test_mixing_meets_targets(docs):
    cells = docs.sparkSession.createDataFrame([("a", "x", 100), ("a", "y", 10), (None, "x", 20), (None, "y", 30)], "source string, lang string, tokens long")
    target = {"source": [("a", 0.3), (None, 0.7)], "lang": [("x", 0.6), ("y", 0.4)]}
    frames = {m: docs.sparkSession.createDataFrame(t, f"{m} string, target double") for m, t in target.items()}
    fitted = mixing.rake(cells, frames).collect()
    for margin, wanted in target.items():
        for value, share in wanted:
            assert abs(sum(r["weight"] for r in fitted if r[margin] == value) - share) < 1e-3
    assert mixing.sampling_plan(docs).count() == docs.count()


def test_mixing_keeps_the_corpus_when_a_tiny_source_joins(spark):
    """Made-up texts."""
    common = [(i, "word " * 500, "en", f"s{i % 2}") for i in range(400)]
    tiny = [(1000 + i, "new", f"l{i}", f"t{i}") for i in range(3)]
    schema = "doc_id long, text string, lang string, source string"
    kept = [mixing.sample_documents(spark.createDataFrame(rows, schema)).where("doc_id < 1000").count() for rows in (common, common + tiny)]
    assert kept[0] >= 399 and kept[1] >= 0.99 * kept[0]


def test_main_text():
    """Made-up pages."""
    weights: dict[str, float] = {}
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home page</a></nav><div class="ad">Buy now</div><article><h1>Big &amp; new</h1>'
        "<p>One <b>two</b>\n three<br>four</p><aside>Other</aside><p>five six</p></article><footer>About us</footer><script>x('<p>no</p>')</script></body></html>"
    )
    assert main_text.extract(page, weights) == "Big & new\nOne two three four\nfive six"
    assert main_text.extract("", weights) == main_text.extract("<p></p>", weights) == ""


def test_main_text_uses_what_was_learned_of_every_element(spark):
    """Made-up pages: one with more kinds of element than go to every task, and a small site with a marked sidebar."""
    kinds = ["".join(chr(97 + k // 26**d % 26) for d in range(4)) for k in range(main_text.COMMON_KEYS + 500)]
    large = "<main>" + "".join(f'<div class="k{kind}">many words in this one</div>' for kind in kinds) + "</main>"
    sidebar = '<div class="zzside">left out</div>'
    small = f"<body><main><p>first text</p></main>{sidebar * 3}</body>"
    asked = f"<body><p>An article of several words</p>{sidebar}<p>goes on here with more words</p></body>"
    pages = spark.createDataFrame([(1, "a", large), (2, "a", large + " "), (3, "b", small), (4, "b", asked), (5, "b", None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_pages(pages, main_text.learn_counts(pages)).collect()}
    assert found[4] == "An article of several words\ngoes on here with more words"
    assert len(found) == 5 and found[5] == ""


def test_main_text_keeps_links_lists_and_tables(spark):
    """Made-up pages: links and lists occur only in the menus of the labelled ones."""
    menu = "<nav><ul>" + "".join(f'<li><a href="/{k}">menu {k}</a></li>' for k in range(9)) + "</ul></nav>"
    labelled = [f"<body>{menu}<article><h1>Title {k}</h1><p>Words of an article</p><p>and more of them</p></article></body>" for k in range(30)]
    linked = "".join(f'<p>Some words with <a href="/{k}">a link</a> and more.</p>' for k in range(5))
    items = "".join(f'<li><a href="/{k}">item {k}</a></li>' for k in range(20))
    asked = {
        100: (linked, "\n".join(["Some words with a link and more."] * 5)),
        101: (f"<p>Short start</p><ul>{items}</ul>", "\n".join(["Short start", *(f"item {k}" for k in range(20))])),
        102: ("<p>Figures</p><table><tr><td>1</td><td>two</td></tr><tr><td>3</td><td>four</td></tr></table>", "Figures\n1\ntwo\n3\nfour"),
        103: (f'<div class="layout has-sidebar"><p>One two three four five.</p>{linked}<div class="sidebar">Aside</div></div>', "One two three four five.\n" + "\n".join(["Some words with a link and more."] * 5)),
        104: (f'<form id="search-page"><div>{linked}</div></form>', "\n".join(["Some words with a link and more."] * 5)),
    }
    pages = list(enumerate(labelled)) + [(k, f"<body>{menu}{page}<footer>About us</footer></body>") for k, (page, _) in asked.items()]
    frame = spark.createDataFrame([(k, "", page) for k, page in pages], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_pages(frame, main_text.learn_counts(frame)).collect()}
    assert {k: found[k] for k in asked} == {k: text for k, (_, text) in asked.items()}
    assert found[3] == "Title 3\nWords of an article\nand more of them"


def test_lattice_scores_are_probabilities(spark):
    """All texts of up to six of the words a and b, made up for the test, after training on "a a a" and "b" in two languages."""
    texts = [" ".join(w) for n in range(7) for w in itertools.product("ab", repeat=n)]
    rows = [(k, "a a a", "x") for k in range(200)] + [(200 + k, "b", "y") for k in range(50)] + [(1000 + k, t, None) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scores = lattice_model.score_texts(frame, F.col("doc_id") < 1000, F.col("lang"), os.environ["TOKENIZER_DIR"])
    total = sum(10 ** r["score"] for r in scores.where("doc_id >= 1000").collect())
    assert 0.5 < total <= 1


def test_lattice_scores_of_a_file_without_words(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(900 + k, None, "en", "s", "x") for k in range(5)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    frame = spark.read.parquet(f"{tmp_path}/docs")
    found = by_id(lattice_model.score_texts(frame, F.lit(True), F.col("lang"), os.environ["TOKENIZER_DIR"]))
    assert len(found) == frame.count() and len({found[k]["score"] for k in range(900, 905)}) == 1


def test_repeated_passages_of_repeated_rows(docs):
    once, twice = (by_id(repeated_passages.remove_repeated(d)) for d in (docs, docs.union(docs)))
    assert once == twice and any(r["n_removed"] for r in once.values())


def test_mixing_to_given_shares_and_many_small_sources(spark):
    """Made-up corpus of 400 sources of 5 to 50 documents."""
    rows = [(1000 * s + k, "word " * 9, "en" if k % 2 else "de", f"s{s}") for s in range(400) for k in range(5 + s % 10 * 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = mixing.sampling_plan(frame).groupBy("source").agg(F.count("*").alias("n"), F.first("rate").alias("rate"))
    rate = {r["n"]: r["rate"] for r in plan.collect()}
    assert len(rate) == 10 and abs(rate[5] / rate[50] - 10 ** (1 - mixing.FLATTENING)) < 0.01
    wanted = {"source": {f"s{s}": 0.5 / 40 for s in range(9, 400, 10)}, "lang": {"de": 0.3}}
    kept = mixing.sample_documents(frame, wanted).collect()
    assert abs(sum(r["lang"] == "de" for r in kept) / len(kept) - 0.3) < 0.05
    assert abs(sum(r["source"] in wanted["source"] for r in kept) / len(kept) - 0.5) < 0.06
    with pytest.raises(ValueError, match="nowhere"):
        mixing.sampling_plan(frame, {"source": {"nowhere": 0.1}})


def test_extra_columns_stay(docs):
    marked = docs.withColumns({c: F.lit(1) for c in ("_id", "id", "digest", "repeat", "alone", "doc", "n_shingles", "component_id")})
    for drop in (exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates, mixing.sample_documents):
        assert drop(marked).columns == marked.columns and drop(marked).count() == drop(docs).count()


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (
        exact_dedup.mark_duplicates(none), near_dedup.near_duplicates(none), repeated_passages.remove_repeated(none),
        fingerprints.fingerprint_documents(none), packing.pack(packing.token_pieces(none, os.environ["TOKENIZER_DIR"])), mixing.sampling_plan(none),
    ):
        assert result.count() == 0
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    for model in (quality, toxicity):
        assert model.score_documents(none, model.train(none, labels, "quality")).count() == 0
        assert model.score_documents(docs, model.train(docs, labels, "quality")).count() == docs.count()
    assert lattice_model.score_texts(none, F.lit(True), F.col("lang"), os.environ["TOKENIZER_DIR"]).count() == 0
