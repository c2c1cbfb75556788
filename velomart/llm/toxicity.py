"""Toxicity of documents by multiple-instance learning, with the sentences that cause it.

Only whole documents are labelled, while toxic ones are mostly harmless text with a few bad
sentences. So each sentence gets a probability of its own, from hashed features of its
words, and a document is toxic unless all its sentences are harmless (noisy-or). Training
fits the document probabilities to the labels; the sentence scores that result from it
then tell which sentences are to blame.

A word's features are the word and its first letters, so inflected and joined forms of a bad
word count too. Only features that are clearly commoner in toxic documents get a weight. The
model is trained on the driver from at most ``TRAIN_DOCS`` documents of each label and
``TRAIN_BYTES`` of text; its size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from velomart.llm.words import Words, bounded, mix, split_words, text_bytes

TRAIN_DOCS = 2000
TRAIN_BYTES = 12 << 20
FEATURE_BITS = 18
PREFIXES = (4, 5, 6, 7, 8)
SURENESS = 2.5
EPOCHS = 80
RATE = 0.3
DECAY = 1e-5

#: Log-odds of a sentence before training: nearly all sentences are harmless.
START = -6.0

NO_LETTER = np.zeros(256, dtype=bool)
NO_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]

SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?\n")] = True


@dataclass
class Model:
    weights: np.ndarray
    start: float


def _features(words: Words, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of the words at ``at``, one row each: the word and its first letters."""
    eight = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))[words.starts[at]]
    length = words.ends[at] - words.starts[at]
    values = [hashes]
    for size in PREFIXES:
        first = mix(eight & np.uint64((1 << 8 * size) - 1) ^ np.uint64(size << 56))
        values.append(np.where(length >= size, first, hashes))
    return (np.stack(values, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's sentence, and the first word of each sentence and of none after the last.

    A sentence ends with its text, or where a full stop, exclamation mark, question mark or line break follows a word.
    """
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    marks = np.r_[0, np.cumsum(SENTENCE_END[words.data])]
    new = np.r_[True, marks[words.starts[1:]] > marks[words.ends[:-1]]]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.cumsum(new) - 1, np.r_[np.flatnonzero(new), len(new)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])]


def _telling(feature: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features are clearly commoner in toxic documents than in others.

    ``feature`` and ``owner`` hold a feature number and a document each. Of a feature's log-odds,
    ``SURENESS`` standard errors are taken off, so rare features need more proof.
    """
    pairs = _distinct(owner.astype(np.int64) << FEATURE_BITS | feature)
    held, label = pairs & ((1 << FEATURE_BITS) - 1), toxic[pairs >> FEATURE_BITS]
    (clean, bad), (all_clean, all_bad) = (
        [np.bincount(held[label == y], minlength=1 << FEATURE_BITS) + 0.5 for y in (0, 1)], np.bincount(toxic, minlength=2) + 1)
    return np.log(bad / all_bad) - np.log(clean / all_clean) - SURENESS * np.sqrt(1 / bad + 1 / clean) > 0


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Learn from whole texts, their labels (1: toxic) and how many documents each stands for, by Adagrad."""
    words = split_words(pa.array(texts, pa.string()), NO_LETTER, lower=True)
    model = Model(np.zeros(1 << FEATURE_BITS), START)
    if not len(words.starts) or not 0 < toxic.sum() < len(toxic):
        return model
    sentence, first = _sentences(words)
    doc = np.searchsorted(words.first, first[:-1], side="right") - 1
    distinct, where, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
    by_word = _features(words, where, distinct)
    seen = _distinct(doc[sentence] * len(distinct) + back)
    telling = _telling(by_word[seen % len(distinct)].ravel(), np.repeat(seen // len(distinct), by_word.shape[1]), toxic)
    at, _ = np.nonzero(used := telling[by_word][back])
    feature, at = by_word[back][used], sentence[at]
    share = weight / weight.sum()
    squares, squares_start = np.full_like(model.weights, 1e-8), 1e-8
    for _ in range(EPOCHS):
        odds = model.start + np.bincount(at, weights=model.weights[feature], minlength=len(doc))
        harmless = np.bincount(doc, weights=np.logaddexp(0, odds), minlength=len(texts))
        pull = np.where(toxic == 1, 1 / np.expm1(np.clip(harmless, 1e-9, 500)), -1.0) * share
        step = pull[doc] * np.exp(-np.logaddexp(0, -odds))
        slope = np.bincount(feature, weights=step[at], minlength=len(model.weights)) - DECAY * model.weights
        squares += slope**2
        model.weights += RATE * slope / np.sqrt(squares)
        squares_start += step.sum() ** 2
        model.start += RATE * step.sum() / np.sqrt(squares_start)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on the ``TRAIN_DOCS`` documents of each label whose ids hash lowest, within ``TRAIN_BYTES``.

    Ids with a null id or label are left out; an id with both labels counts as toxic. Without
    documents of both labels, the model finds every text harmless.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("toxic"))
    by_label = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id")
    chosen = known.withColumn("rank", F.row_number().over(by_label)).where(F.col("rank") <= TRAIN_DOCS).drop("rank")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = (
        texts.join(F.broadcast(chosen), "id")
        .withColumn("bytes", F.sum(F.octet_length("text").cast("long")).over(by_label.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("rank", F.row_number().over(by_label))
        .where((F.col("rank") <= TRAIN_DOCS) & (F.col("bytes") <= TRAIN_BYTES // 2)).select("toxic", "text").collect()
    )
    toxic = np.array([r["toxic"] for r in rows], dtype=np.int64)
    taken = np.bincount(toxic, minlength=2)
    return fit([r["text"] for r in rows], toxic, np.array([counts[y] / taken[y] for y in toxic]))


ADDED = ["toxicity", "n_sentences", "toxic_sentences"]
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType()), StructField("score", DoubleType())]))


def _score(shared, text_name: str, threshold: float, keep_text: bool = True):
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in bounded(batches, text_name, 1 << 20):
            column = batch.column(batch.schema.get_field_index(text_name))
            words = split_words(column, NO_LETTER, lower=True)
            sentence, first = _sentences(words)
            distinct, where, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
            by_word = model.weights[_features(words, where, distinct)].sum(axis=1)
            odds = model.start + np.bincount(sentence, weights=by_word[back], minlength=len(first) - 1)
            doc = np.searchsorted(words.first, first[:-1], side="right") - 1
            harmless = np.bincount(doc, weights=np.logaddexp(0, odds), minlength=len(column))
            score = np.exp(-np.logaddexp(0, -odds))
            bad = np.flatnonzero(score >= threshold)
            letters = np.r_[0, np.cumsum(words.data & 0xC0 != 0x80)]
            offset = letters[text_bytes(column)[1]][doc[bad]]
            spans = pa.StructArray.from_arrays([
                pa.array(letters[words.starts[first[bad]]] - offset), pa.array(letters[words.ends[first[bad + 1] - 1]] - offset),
                pa.array(score[bad])], fields=list(span))
            bounds = np.searchsorted(doc[bad], np.arange(len(column) + 1)).astype(np.int32)
            kept = batch if keep_text else batch.drop_columns([text_name])
            yield pa.RecordBatch.from_arrays([
                *kept.columns, pa.array(-np.expm1(-harmless)), pa.array(np.bincount(doc, minlength=len(column))),
                pa.ListArray.from_arrays(pa.array(bounds), spans),
            ], [*kept.schema.names, *ADDED])
    return run


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3, text_col: str = "text",
                   keep_text: bool = True) -> DataFrame:
    """Add each text's ``toxicity`` (0 to 1), ``n_sentences`` and ``toxic_sentences``.

    The last lists the sentences whose own score reaches ``threshold``, with the places of
    their first letter and after their last one, counted in characters from 0. Null texts,
    and those without letters, have no sentences and a toxicity of 0. Input columns
    named like an added one are replaced. Without ``keep_text``, the texts aren't returned,
    which spares executors memory where only scores are wanted.
    """
    docs = docs.drop(*ADDED)
    names = docs.columns
    inner, text = docs.toDF(*[f"c{i}" for i in range(len(names))]), f"c{names.index(text_col)}"
    kept = [n for n in names if keep_text or n != text_col]
    types = (DoubleType(), LongType(), SPANS)
    schema = StructType([
        *[f for f in inner.schema if keep_text or f.name != text], *[StructField(n, t) for n, t in zip(ADDED, types, strict=True)]])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return inner.mapInArrow(_score(shared, text, threshold, keep_text), schema).toDF(*kept, *ADDED)
