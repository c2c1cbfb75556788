"""Spelling variants: every word with its one-edit neighbours and the frequent word it stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The vocabulary is cut into blocks of words that agree in all but ``FREE`` letters of the
shorter word, so near words always meet in a block, and in one only: the one that holds
their first difference. Inside blocks, a bit-sliced index has one bit set per place and
letter, with a bit for each word. Reading a word letter by letter, a few bit operations
keep the sets of words that match it so far without error, and with one, whose places
are then shifted by one letter, for all words of a block at a time.

A block can't hold more words than its free letters have spellings, about 740,000, however
large the vocabulary is. Blocks are keyed by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.words import mix
from velomart.session import run_dir, write_step

#: Letters of a word: A to Z, a to z, and U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"

FREE = 2
SLAB = 1024

ROWS = "block long, id long, n long, letters int"
NEAR = "id long, n_near long, best_n long, best long"


def lower(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def letter_runs(docs: DataFrame, least_letters: int = 7, text_col: str = "text") -> DataFrame:
    """One row for each maximal run of at least ``least_letters`` letters, lower-cased as ``word``, with the other columns.

    An input column named ``word`` is replaced. Null texts have no runs.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", lower(F.col("word")))


def _blocks(least: int):
    """The blocks of each word, with its free letters there; words one letter longer than a block's others are marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode("latin-1") for w in batch.column(1).to_pylist()]
            if not words:
                continue
            text = np.frombuffer(b"".join(words) + bytes(FREE + 1), np.uint8)
            size = np.array([len(w) for w in words])
            first = np.cumsum(size) - size
            place = np.arange(size.sum()) - np.repeat(first, size)
            back = np.repeat(size, size) - place
            sums = [np.r_[np.uint64(0), np.cumsum(mix(text[:len(place)] + (at.astype(np.uint64) << np.uint64(9) | side) * np.uint64(256)))]
                    for side, at in ((np.uint64(0), place), (np.uint64(256), back))]
            for longer in (0, 1):
                own = np.flatnonzero(size - longer >= least)
                shorter = size[own] - longer
                count = shorter // FREE + 1
                word = np.repeat(own, count)
                shorter = np.repeat(shorter, count)
                begin = FREE * (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count))
                start, end = first[word], first[word] + size[word]
                rest = np.maximum(shorter - begin - FREE, 0)
                block = mix(sums[0][start + begin] - sums[0][start]) + sums[1][end] - sums[1][end - rest]
                letters = np.full(len(word), longer << 8 * (FREE + 1), dtype=np.int32)
                for i in range(FREE + longer):
                    at = start + begin + i
                    letters |= np.where(at < end, text[np.minimum(at, len(text) - 1)], 0).astype(np.int32) << 8 * i
                yield pa.RecordBatch.from_arrays([
                    pa.array(mix(block ^ mix((shorter << 32 | begin).astype(np.uint64))).view(np.int64)),
                    batch.column(0).take(pa.array(word)), batch.column(2).take(pa.array(word)), pa.array(letters),
                ], ["block", "id", "n", "letters"])
    return run


def _bit_sets(values: np.ndarray, most: int) -> np.ndarray:
    """For each value below ``most``, the set of places that hold it, one bit a place."""
    held = np.zeros((most, len(values)), dtype=bool)
    held[values, np.arange(len(values))] = True
    return np.packbits(held, axis=1)


def one_edit_pairs(letters: np.ndarray, block: np.ndarray, words: np.ndarray, block_w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``letters`` and ``words`` whose words share a block and first differ in its free letters, by one edit."""
    place = [_bit_sets(words >> 8 * i & 255, 256) for i in range(FREE + 1)]
    read = [letters >> 8 * i & 255 for i in range(FREE + 1)]
    longer = _bit_sets(words >> 8 * (FREE + 1), 2)
    exact = _bit_sets(block_w, int(max(block_w.max(), block.max())) + 1)[block]
    replaced = inserted = deleted = np.zeros_like(exact)
    for i in range(FREE):
        here = place[i][read[i]]
        inserted = (inserted | exact) & place[i + 1][read[i]]
        deleted = deleted & place[i - 1][read[i]] | exact if i else exact
        replaced = replaced & here | exact & ~here
        exact = exact & here
    deleted = deleted & place[FREE - 1][read[FREE]] & ~exact
    from_short = replaced & longer[0] | inserted & ~exact & longer[1]
    near = np.where((letters >> 8 * (FREE + 1) == 1)[:, None], deleted & longer[0], from_short)
    return np.nonzero(np.unpackbits(near, axis=1, count=len(words)))


def _tiles(cuts: np.ndarray, slab: int) -> Iterator[tuple[slice, slice]]:
    """Row ranges to compare: runs of whole blocks of about ``slab`` rows, and all parts of a larger block with each other."""
    at = 0
    while at < len(cuts) - 1:
        upto = max(at + 1, int(np.searchsorted(cuts, cuts[at] + slab, side="right")) - 1)
        parts = [slice(a, min(a + slab, cuts[upto])) for a in range(cuts[at], cuts[upto], slab)]
        yield from ((a, b) for a in parts for b in parts)
        at = upto


def _near(slab: int):
    """Near words per word and block: how many, and the most frequent one. Rows come sorted by block."""
    def compare(block, ids, n, letters):
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        size = np.diff(np.r_[cuts, len(block)])
        shared = np.repeat(size > 1, size)
        ids, n, letters, size = ids[shared], n[shared], letters[shared], size[size > 1]
        number, cuts = np.repeat(np.arange(len(size)), size), np.r_[0, np.cumsum(size)]
        for own, other in _tiles(cuts, slab):
            low = number[own][0]
            a, b = one_edit_pairs(letters[own], number[own] - low, letters[other], number[other] - low)
            if not len(a):
                continue
            order = np.lexsort((ids[other][b], -n[other][b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[own][a[first]]), pa.array(np.diff(np.r_[first, len(a)])),
                pa.array(n[other][b[first]]), pa.array(ids[other][b[first]]),
            ], ["id", "n_near", "best_n", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy() for c in batch.columns]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1]))
            if whole:
                yield from compare(*[x[:whole] for x in held])
                held = [x[whole:] for x in held]
        if held is not None:
            yield from compare(*held)
    return run


def _last_forms(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``root``, the end of the chain of forms. Each step is ten times as frequent, so chains are short."""
    ends, step = links.select("id", F.col("form_id").alias("root")), 0
    while True:
        ends = write_step(ends, folder, f"roots-{step}")
        after = ends.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if ends.join(after, "root", "left_semi").isEmpty():
            return ends
        ends, step = ends.join(after, "root", "left").select("id", F.coalesce("next", "root").alias("root")), step + 1


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10,
                   word_col: str = "word") -> DataFrame:
    """The distinct words, each with the frequent word it is likely a variant of.

    ``words`` has one row for each occurrence. Kept are words of at least ``least_letters``
    letters that occur ``least_count`` times or more. Returns ``word``, ``n`` (occurrences),
    ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent of them and
    its occurrences, if at least ``ratio`` times ``n``; ties go to the first in code-point
    order; else null), and ``root``, where following the forms ends (the word itself if it has none).
    Null words are left out, and so are words with characters that aren't letters.
    """
    if ratio < 2:
        raise ValueError("A form must be at least twice as frequent as its variants")
    folder = run_dir(words.sparkSession, "spelling")
    counted = (
        words.where(F.col(word_col).rlike(f"^{LETTERS}{{{least_letters},}}$")).groupBy(F.col(word_col).alias("word"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )
    ordered = counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    vocabulary = write_step(ordered, folder, "vocabulary")
    near = (
        vocabulary.mapInArrow(_blocks(least_letters), ROWS).repartition("block").sortWithinPartitions("block")
        .mapInArrow(_near(SLAB), NEAR).groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.max(F.struct("best_n", (-F.col("best")).alias("best"))).alias("top"))
        .select("id", "n_near", F.col("top.best_n").alias("form_n"), (-F.col("top.best")).alias("form_id"))
    )
    judged = write_step(vocabulary.join(near, "id", "left"), folder, "near")
    links = judged.where(F.col("form_n") >= ratio * F.col("n")).select("id", "form_id", "form_n")
    spelled = vocabulary.select("id", "word")
    named = (
        links.join(_last_forms(links, folder), "id")
        .join(spelled.toDF("form_id", "form"), "form_id").join(spelled.toDF("root", "root_word"), "root")
        .select("id", "form", "form_n", F.col("root_word").alias("root"))
    )
    return judged.drop("form_n").join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
