"""Web archives, URL filter, vector search, SentencePiece and components on small invented rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import zstandard

from velomart.llm import hash_forest, max_score, pieces, url_filter, warc
from velomart.llm.components import connected_components


def test_archive_round_trip(spark, scratch):
    """Page rows are made up; one URL holds a line break, and two ids have the same payload."""
    rows = [(1, "http://a.test/x\r\ny", "<p>é</p>"), (2, None, None), (3, "http://b.test", "<p>é</p>"),
            (4, "http://c.test", ""), (5, "http://d.test", "\r\n\r\n" * 200_000), (5, "http://d.test", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, f"{scratch}/archive")
    found = {(r["record_id"], r["payload_bytes"]): r for r in warc.read_records(index, f"{scratch}/archive").collect()}
    assert len(found) == len(rows)
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(page, last.get(html or "", 0))
    for page, _, html in rows:
        data = (html or "").encode()
        record = found[page, len(data)]
        first = last[html or ""]
        assert record["refers_to"] == (None if first == page else first)
        assert record["payload"] == (data if first == page else None)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    folder = f"{scratch}/archive/bundles"
    whole = b"".join(
        zstandard.ZstdDecompressor().stream_reader(open(f"{folder}/{name}", "rb"), read_across_frames=True).read()
        for name in os.listdir(folder) if name.endswith(".zst"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows)


def test_damaged_payloads_are_refused():
    """The record is made up and damaged on purpose: one letter changed, then the end cut off."""
    page = b"<p>some page</p>"
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    data = warc.record(1, "http://a.test", page, len(page), digest, 1, "2024-01-01T00:00:00Z")
    assert warc.parse(data)["payload"] == page
    for damaged in (data.replace(b"some", b"same"), data[:-9]):
        with pytest.raises(ValueError, match="damaged"):
            warc.parse(damaged)


def test_url_verdicts(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    urls = ["https://WWW.Example.com/de/1?x", "http://example.net/en/a", "http://sub.example.net/", "http://notexample.com/de/",
            "http://x.org/fr/#t", "http://net", None, "no scheme", "http://cheap-pills.test/buy/viagra", "a?b://q.net/en"]
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(rows, model).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == [
        "example.com/de/", "example.net/en/", "net/", None, "org/fr/", None, None, None, None, "net/"]
    assert [found[i]["verdict"] for i in (0, 1, 2, 4, 8)] == ["block", "allow", "block", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[6]["host"], found[7]["path"]) == ("www.example.com", "/de/1", "", "")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 12)).astype(np.float32))]
    rows += [(600 + i, rows[0][1]) for i in range(30)]
    rows += [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [None] * 12), (704, [float("inf")] * 12)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def brute_force(table, change, k, keep_zero):
    rows = [(r["vec_id"], np.array(r["embedding"], dtype=np.float64)) for r in table.collect()
            if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    rows = [(i, change(v)) for i, v in rows if keep_zero or v.any()]
    return {i: sorted(((-float(v @ q), j) for j, v in rows if j != i))[:k] for i, q in rows if i % 50 == 0}


@pytest.mark.parametrize("k", [5, 100])
def test_exact_top_k(vectors, k):
    expected = brute_force(vectors, lambda v: np.floor(256 * v), k, True)
    found = max_score.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=k).collect()
    assert {(r["query_id"], r["rank"], r["id"], r["score"]) for r in found} == {
        (q, n + 1, i, -s) for q, best in expected.items() for n, (s, i) in enumerate(best)}


def test_nearest_neighbours(vectors):
    expected = brute_force(vectors, lambda v: v, 20, False)
    found = hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=20).collect()
    hits = {(r["query_id"], r["id"]) for r in found} & {(q, i) for q, best in expected.items() for _, i in best}
    assert len(found) == 20 * len(expected) and len(hits) >= 0.9 * len(found)
    assert max_score.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = SentencePieceProcessor(model_file=path), pieces.Vocabulary(spark, path)
    texts = [None, "", " ", "   three  spaces ", "Hello world, hello world", "漢字 é 😀\n\ttab", "<s> </s>", "x " * 300,
             "internationalisation representation", "internationalisation representation", "a" * 400]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, row int")
    encoded = pieces.encode(rows, vocabulary)
    assert sorted((r["text"] or "", r["ids"]) for r in encoded.collect()) == sorted((t or "", library.encode(t or "")) for t in texts)
    back = encoded.join(pieces.decode(encoded, vocabulary), "row").collect()
    assert len(back) == len(texts) and all((r["text"] or "") == r["decoded"] for r in back)
    assert pieces.encode(rows.limit(0), vocabulary).count() == 0


def test_long_words_equal_the_library(spark):
    """Words over 512 characters: made-up encoded data, code, Chinese and Thai text, and runs of letters and spaces."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = SentencePieceProcessor(model_file=path), pieces.Vocabulary(spark, path)
    rng = random.Random(4)
    texts = [
        base64.b64encode(rng.randbytes(6000)).decode(), "internationalisation" * 60, "if(a){return[b,c]};" * 90,
        "".join(rng.choice("的一是在不了有和人这中大为上个国我以要他") for _ in range(3000)), "ภาษาไทยไม่มีช่องว่าง" * 50,
        "a" * 1501, " " * 1300 + "end", "start" + " " * 1300, "😀é" * 400, "short " + "longer" * 100 + " short",
    ]
    encoded = pieces.encode(spark.createDataFrame([(t,) for t in texts], "text string"), vocabulary)
    assert {r["text"]: r["ids"] for r in encoded.collect()} == {t: library.encode(t) for t in texts}


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(7, 7), (None, 3)]
    root = {}
    find = lambda i: i if root.setdefault(i, i) == i else find(root[i])
    for a, b in edges:
        if a is not None and a != b:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, find(i)) for i in root}
