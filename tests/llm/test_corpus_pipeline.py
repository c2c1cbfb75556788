"""Stages of the corpus pipeline on small invented documents."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "own", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_unlabelled_documents_stay(spark):
    texts = ["some plain words", "слова", "漢字", "7 é", None, "", "12 … !"]
    docs = documents(spark, [(i, text, None) for i, text in enumerate(texts)])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3]


def test_near_copies_are_judged_by_row(spark):
    """Rows 2 share an id but not a text; only one of them is a near copy. Row 5 and the null text come twice."""
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a"), "en"), (2, text("a") + " end", "en"), (2, text("b"), "en"), (5, text("c"), "en"), (5, text("c"), "en"),
            (None, text("d"), "en"), (7, text("d"), "en"), (None, text("e"), "en"), (8, None, "en"), (8, None, "en"), (9, None, "en")]
    docs = documents(spark, rows).repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, (r["text"] or "-")[0]) for r in kept.collect())
    assert found == [(0, "e"), (1, "a"), (2, "b"), (5, "c"), (7, "d"), (8, "-"), (9, "-")]


def test_stages_keep_all_columns(spark):
    """Columns named like those that the stages add inside keep their made-up values."""
    names = ["language", "language_share", "n_words", "n_removed", "row", "hash", "_0", "component_id"]
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [passage + " one", " ".join(f"own{i}" for i in range(50)) + " " + passage + " two", "plain words", passage]
    rows = [(i, text, "en", "own", len(text), *[f"{n} {i}" for n in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    for stage, left in ((corpus_pipeline.known_language, [0, 1, 2, 3]), (corpus_pipeline.one_of_each_group, [0, 1, 2]),
                        (corpus_pipeline.without_repeated_passages, [0, 1, 2])):
        found = sorted(stage(spark, docs, "").collect())
        assert [r["doc_id"] for r in found] == left
        for r in found:
            assert [r[n] for n in names] == [f"{n} {r['doc_id']}" for n in names]
            assert r["n_chars"] == len(r["text"])
    assert found[1]["text"].split() == texts[1].split()[:50] + ["two"]


@pytest.mark.parametrize("rows", [[], [(i, f"some text {i} " * (40 * i), "en") for i in range(5)] + [(9, None, None)]])
def test_whole_pipeline(spark, scratch, rows):
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == {i for i, text, _ in rows if text}
    for doc in {r["doc_id"] for r in pieces}:
        own = [r for r in pieces if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]
