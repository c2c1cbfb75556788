"""Operators on documents, against plain Python versions on invented texts with odd rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomart.llm import language_id, license_scan, near_copies, packing, passages

SCHEMA = "doc_id long, text string, n_words string, doc string"


def invented_texts():
    """Made-up texts: copies, near copies, shared passages, short, blank, null and very long ones."""
    rng = random.Random(3)
    words = [f"W{i}x" if i % 7 else f"é{i}," for i in range(900)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    shared, texts = text(70), [None, "", " \n\t ", "one", "one two three four", "ONE two three four", "a b c d e f"]
    for _ in range(25):
        base = text(rng.randrange(5, 260))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(0, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy))
        texts.append(" ".join(text(20) + shared[:rng.randrange(45, 70)] + text(20)))
    for n in range(4, 13):
        base = text(n + 4)
        texts += [" ".join(base), " ".join(base[:-1]), " ".join(base[1:])]
    texts.append(" ".join(text(20_000) + shared))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_groups(texts):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    holders = defaultdict(list)
    for i in sorted(sets):
        for j, both in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 150])
def test_near_copy_groups(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    found = {r["doc"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == expected_groups(texts)


def test_lowest_hashes_always_share_enough():
    for n in range(1, 600):
        for m in near_copies.partners(n):
            both = near_copies.overlap(n, m)
            least = min(min(near_copies.lowest(k), k) - k + both for k in (n, m))
            assert least >= max(1, n // 5) or both > min(n, m)


def assert_passages_removed(docs, texts, often=passages.OFTEN):
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs, often=often).collect()}
    first = {}
    for i, text in texts:
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = set()
        for k, window in enumerate(windows):
            if first.setdefault(window, i) < i:
                gone.update(range(k, k + 50))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert (found[i]["text"] or "").split() == kept
        assert gone or found[i]["text"] == text
    assert any(r["n_removed"] for r in found.values())


@pytest.mark.parametrize("often", [2, passages.OFTEN])
def test_repeated_passages(docs, texts, often):
    assert_passages_removed(docs, texts, often)


def test_a_phrase_in_all_documents_is_spread(spark):
    """300 made-up texts share 30 words and differ around them; every tenth repeats the one before from there on."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, texts = words(30), []
    for i in range(300):
        after = texts[-1][1].split()[40:] if i % 10 == 9 else phrase + words(40)
        texts.append((i, " ".join(words(40) + after)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert_passages_removed(docs, texts, often=20)
    rows = docs.selectExpr("doc_id AS doc", "text", "xxhash64(text) AS body")
    largest = lambda often: passages.candidate_runs(rows, 50, often).groupBy("key").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n")).agg(F.max("n")).first()[0]
    assert largest(20) < largest(passages.OFTEN) / 5


def test_rows_that_share_an_id_keep_their_passages(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 80)]


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=256).toPandas().sort_values(["doc", "start"])
    for i, text in texts:
        own = pieces[pieces.doc == i]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert total <= 256 and total & (total - 1) == 0


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 4, indexing="ij"), -1).reshape(-1, 4)
    place = packing.hilbert_key(cells, 3)
    assert sorted(place) == list(range(8**4))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_languages(spark):
    rng = random.Random(5)
    ends = {"aa": ["ing", "tion", "the"], "bb": ["ung", "keit", "sch"], "cc": ["ción", "mente", "os"]}
    word = lambda k: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(2)) + rng.choice(ends[k])
    rows = [(i, " ".join(word(k) for _ in range(60)), k) for i, k in enumerate(sorted(ends) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id % 4 <> 2"))
    found = language_id.identify_languages(table.where("doc_id % 4 = 2"), model).collect()
    assert all(r["language"] == r["lang"] and 0.8 < r["language_share"] <= 1 for r in found)

    mixed = " ".join([word("aa") for _ in range(20)] + [word("bb") for _ in range(30)])
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, ""), (4, "12 … !")], "language long, text string")
    by_text = {r["text"]: r for r in language_id.identify_languages(odd, model, spans=True).collect()}
    assert [by_text[t]["language"] for t in (mixed, None, "", "12 … !")] == ["bb", "und", "und", "und"]
    longest = sorted(by_text[mixed]["language_spans"], key=lambda s: s["start"] - s["stop"])[:2]
    assert {(s["language"]) for s in longest} == {"aa", "bb"}


def test_every_language_is_learned(spark, monkeypatch):
    """More languages than a machine word has bits, trained in several parts."""
    monkeypatch.setattr(language_id, "CELLS", 20_000)
    rng = random.Random(6)
    words = {f"l{k:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(8)] for k in range(70)}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i, k in enumerate(sorted(words) * 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(table, language_id.train(table)).collect()
    assert [r["doc_id"] for r in found if r["language"] != r["lang"]] == []


def test_words_are_labelled_in_the_context_of_the_whole_text(spark):
    """A word that no language claims takes that of the words before it, wherever it stands."""
    model = language_id.fit(["alpha alpha alpha"] * 40 + ["oder oder oder"] * 40, ["aa"] * 40 + ["bb"] * 40)
    model.transitions[:] = [[4, -4], [-4, 4]]
    lengths = [10, 63, 64, 128, 200]
    texts = spark.createDataFrame([("oder " * n + "xyz",) for n in lengths], "text string")
    found = language_id.identify_languages(texts, model, spans=True).collect()
    assert sorted([tuple(s) for s in r["language_spans"]] for r in found) == [[(0, n + 1, "bb")] for n in lengths]


def test_licenses(spark):
    notice = "x. This work is licensed under the GNU General Public License, version 3. Also: MIT\nLicense"
    rows = [(1, notice), (2, None), (3, "mit licenses"), (4, "Licensed under CC BY-NC 4.0"), (5, "Licensed under CC BY-SA 4.0")]
    found = {r["doc"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_phrases"], found[1]["first_phrase"], found[1]["last_phrase"]) == (2, 8, 14)
    assert found[1]["phrase_labels"] == ["gpl", "mit"] and (1, 13) in {(m["start"], m["stop"]) for m in found[1]["matches"]}
    assert (found[2]["n_words"], found[2]["n_phrases"], found[2]["first_phrase"], found[2]["score"]) == (0, 0, None, 0)
    assert found[3]["labels"] == [] and found[4]["labels"] == ["cc-by-nc"] and found[5]["labels"] == []


def test_every_license_block_is_found():
    """Made-up words; the first blocks don't overlap each other, and others are random mixtures."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(20)]
    template = license_scan.Template("own", " ".join(words), {w: i for i, w in enumerate(words)})
    chain = words[:18] + ["x", "y"]
    for text in [chain * 3, *[[rng.choice([*words, "x"]) if rng.random() < 0.1 else words[i % 20] for i in range(130)] for _ in range(20)]]:
        hashes = license_scan.word_hashes(text)
        rare = [i for i, h in enumerate(hashes.tolist()) if template.rank.get(h, 99) < template.prefix]
        found = {(a, b) for a, b, _ in template.matches(hashes, np.array(rare, dtype=np.int64))}
        expected = {(i, min(i + 20, len(text))) for i in range(len(text)) if 10 * len(set(text[i:i + 20]) & set(words)) >= 9 * 20}
        assert found == expected


def test_empty_tables(no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_copies.near_copy_groups(no_docs).count() == 0
    assert passages.remove_repeated_passages(no_docs).count() == 0
    assert packing.pack_documents(no_docs, path).count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
    model = language_id.train(no_docs.withColumnRenamed("doc", "lang"))
    assert language_id.identify_languages(no_docs, model).count() == 0


def test_a_model_of_no_languages_knows_none(spark, no_docs):
    model = language_id.train(no_docs.withColumnRenamed("doc", "lang"))
    found = language_id.identify_languages(spark.createDataFrame([("some words",)], "text string"), model).first()
    assert (found["language"], found["language_share"]) == ("und", 0)


def test_checksums_are_those_of_the_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    piece = packing.pack_documents(spark.createDataFrame([(7, None)], "doc_id long, text string"), path).first()
    assert zlib.crc32(piece["ids"]) == zlib.crc32(b"\x01\0\0\0")
