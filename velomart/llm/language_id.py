"""Language identification of words in mixed-language text with a linear-chain CRF.

A word's features are its prefixes and suffixes, its inner letter n-grams and the
languages whose lexicon (their frequent words) holds it. Feature weights and
transition weights are learned together from documents of known language, spliced
into mixed sequences so that switches between languages occur. Forward-backward gives
each word's probability of each language. A document's language is the one with
the largest expected share of its words.

The model is trained on the driver from at most ``TRAIN_DOCS`` documents of every
language. Its size grows with the number of languages, not with that of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from velomart.llm.words import Words, bounded, mix, split_words

TRAIN_DOCS = 120
LEXICON_WORDS = 500
FEATURE_BITS = 16
SEGMENT = 64
EPOCHS = 40
UNKNOWN = "und"

#: Text labelled at a time, with eight languages or fewer. All its texts step together, so small slices cost more.
LABEL_BYTES = 2 << 20

#: Most word scores (words times languages) that training holds at a time.
CELLS = 1 << 24

#: Sets of languages are bit masks of any length; their remainder by this prime fits a feature.
MASK_PRIME = (1 << 64) - 59

NO_LETTER = np.zeros(256, dtype=bool)
NO_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    holders: np.ndarray


def _features(words: Words, at: np.ndarray, hashes: np.ndarray, lexicon: np.ndarray,
              holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and the word of each, for the words at ``at`` with the given hashes."""
    eight = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))
    starts, length = words.starts[at], words.ends[at] - words.starts[at]
    values, owners = [], []

    def add(kind: int, value: np.ndarray, owner: np.ndarray) -> None:
        values.append(mix(value ^ np.uint64(kind << 56)) >> np.uint64(64 - FEATURE_BITS))
        owners.append(owner)

    for size in (1, 2, 3, 4):
        mask = np.uint64((1 << 8 * size) - 1)
        long = np.flatnonzero(length >= size)
        add(size, eight[starts[long]] & mask, long)
        add(size + 8, eight[starts[long] + length[long] - size] & mask, long)
        if size > 1:
            count = np.maximum(length - size + 1, 0)
            owner = np.repeat(np.arange(len(at)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            add(size + 16, eight[starts[owner] + place] & mask, owner)
    place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    add(32, np.where(lexicon[place] == hashes, holders[place], np.uint64(0)), np.arange(len(at)))
    return np.concatenate(values).astype(np.int64), np.concatenate(owners)


def _scores(feature: np.ndarray, owner: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(owner, weights=w[feature], minlength=count) for w in weights], axis=1)


def _posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of each transition.

    ``scores`` holds the words of segments or whole texts one after another. All step together,
    longest first, so that step ``t`` takes only those that reach it. ``scores`` is overwritten.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max() + 1), side="right")
    scores -= scores.max(axis=1, keepdims=True)
    emit = np.exp(scores, out=scores)
    move = np.exp(transitions)
    forward = emit.copy()
    for t in range(lengths.max()):
        at = first[:active[t + 1]] + t
        if t:
            forward[at] = forward[at - 1] @ move * emit[at]
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    backward, expected = np.ones_like(emit), np.zeros_like(move)
    for t in range(lengths.max() - 1, 0, -1):
        at = first[:active[t + 1]] + t
        after = emit[at] * backward[at]
        before = after @ move.T
        scale = 1 / (forward[at - 1] * before).sum(axis=1, keepdims=True)
        expected += (forward[at - 1] * scale).T @ after * move
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    forward *= backward
    forward /= forward.sum(axis=1, keepdims=True)
    return forward, expected


def _segments(first: np.ndarray) -> np.ndarray:
    """Lengths of the runs of at most ``SEGMENT`` words that the training sequence is cut into."""
    words = np.diff(first)
    pieces = -(-words // SEGMENT)
    lengths = np.full(pieces.sum(), SEGMENT)
    last = np.cumsum(pieces)[words > 0] - 1
    lengths[last] = (words[words > 0] - 1) % SEGMENT + 1
    return lengths


def fit(texts: list[str], languages: list[str], seed: int = 7) -> Model:
    """Learn feature and transition weights from texts of known language by Adagrad."""
    names = sorted(set(languages))
    words = split_words(pa.array(texts, pa.string()), NO_LETTER, lower=True)
    hashes = words.hashes()
    label = np.repeat([names.index(x) for x in languages], np.diff(words.first))
    holders: dict[int, int] = {}
    for k in range(len(names)):
        value, count = np.unique(hashes[label == k], return_counts=True)
        for h in value[np.argsort(-count, kind="stable")[:LEXICON_WORDS]].tolist():
            holders[h] = holders.get(h, 0) | 1 << k
    lexicon = np.array(sorted(holders) or [0], dtype=np.uint64)
    masks = np.array([holders.get(int(h), 0) % MASK_PRIME for h in lexicon], dtype=np.uint64)

    rng = np.random.default_rng(seed)
    cuts = np.unique(np.r_[words.first, rng.integers(0, len(hashes) + 1, len(hashes) // 16)])
    runs = np.split(np.arange(len(hashes)), cuts[1:-1])
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))] or [np.zeros(0, int)]).astype(np.int64)
    label = label[order]

    size = len(names)
    weights, transitions = np.zeros((size, 1 << FEATURE_BITS)), np.zeros((size, size))
    model = Model(names, weights, transitions, lexicon, masks)
    if size < 2 or not len(order):
        return model
    inner = np.arange(1, len(order)) % SEGMENT > 0
    seen = np.zeros_like(transitions)
    np.add.at(seen, (label[:-1][inner], label[1:][inner]), 1)
    parts, most = [], max(1, CELLS // (SEGMENT * size)) * SEGMENT
    for start in range(0, len(order), most):
        own = order[start:start + most]
        distinct, where, back = np.unique(hashes[own], return_index=True, return_inverse=True)
        feature, owner = _features(words, own[where], distinct, lexicon, masks)
        parts.append((feature.astype(np.uint16), owner.astype(np.int32), back, len(distinct), label[start:start + most]))
    squares, squares_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(EPOCHS):
        steps, expected = np.zeros_like(weights), np.zeros_like(transitions)
        for feature, owner, back, count, truth in parts:
            miss, moves = _posteriors(
                _scores(feature, owner, weights, count)[back], _segments(np.array([0, len(back)])), transitions)
            expected += moves
            miss = np.negative(miss, out=miss)
            miss[np.arange(len(back)), truth] += 1
            for k in range(size):
                by_word = np.bincount(back, weights=miss[:, k], minlength=count)
                steps[k] += np.bincount(feature, weights=by_word[owner], minlength=1 << FEATURE_BITS)
        for k, step in enumerate(steps / len(order)):
            squares[k] += step**2
            weights[k] += 0.2 * step / np.sqrt(squares[k])
        step = (seen - expected) / len(order)
        squares_t += step**2
        transitions += 0.2 * step / np.sqrt(squares_t)
    return model


def train(docs: DataFrame, language_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on the ``TRAIN_DOCS`` documents of each language whose ids hash lowest.

    Rows with a null text, language or id are left out.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"),
    ).where("id IS NOT NULL AND language IS NOT NULL AND text IS NOT NULL")
    lowest = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    ids = (
        labelled.select("id", "language")
        .withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= TRAIN_DOCS).select("id")
    )
    rows = labelled.join(F.broadcast(ids), "id", "left_semi").orderBy("id").collect()
    return fit([r["text"] for r in rows], [r["language"] for r in rows])


def _label(model, text_name: str, with_spans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in bounded(batches, text_name, LABEL_BYTES * 8 // max(8, len(m.languages))):
            column = batch.column(batch.schema.names.index(text_name))
            words = split_words(column, NO_LETTER, lower=True)
            count = np.diff(words.first)
            share = np.zeros((len(count), max(1, len(m.languages))))
            found = np.zeros((0, share.shape[1]))
            if len(words.starts) and m.languages:
                hashes = words.hashes()
                distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
                scores = _scores(*_features(words, where, distinct, m.lexicon, m.holders), m.weights, len(distinct))
                found, _ = _posteriors(scores[back], count[count > 0], m.transitions)
                sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
                share = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(count, 1)[:, None]
            best = share.argmax(axis=1)
            known = count > 0
            ascii_letter = np.r_[0, np.cumsum(words.data[words.starts] < 128)]
            for i in np.flatnonzero(known & (ascii_letter[words.first[1:]] == ascii_letter[words.first[:-1]])):
                known[i] = any(c.isalpha() for c in column[int(i)].as_py())
            known &= bool(m.languages)
            names = np.array([*m.languages, UNKNOWN], dtype=object)
            columns = [
                pa.array(names[np.where(known, best, len(m.languages))], pa.string()),
                pa.array(np.where(known, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)),
            ]
            if with_spans:
                columns.append(_spans(found.argmax(axis=1), words.first, names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], [*batch.schema.names, *ADDED[:len(columns)]])
    return run


ADDED = ["language", "language_share", "language_spans"]
SPAN = StructType([StructField("start", LongType()), StructField("stop", LongType()), StructField("language", StringType())])


def _spans(label: np.ndarray, first: np.ndarray, names: np.ndarray) -> pa.Array:
    out = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        own = label[begin:end]
        cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else own
        out.append([{"start": int(a), "stop": int(b), "language": names[own[a]]}
                    for a, b in zip(cuts, np.r_[cuts[1:], len(own)], strict=True)] if len(own) else [])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("language", pa.string())])))


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text", spans: bool = False) -> DataFrame:
    """Add each text's ``language`` and ``language_share``, its expected share of the words.

    With ``spans``, also ``language_spans``: runs of words labelled alike. Words are
    runs of letters. A null text, or one without a letter, is ``und`` with share 0.
    Input columns named like an added one are replaced.
    """
    added = ADDED[:2 + spans]
    docs = docs.drop(*added)
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    types = (StringType(), DoubleType(), ArrayType(SPAN))
    schema = StructType([*inner.schema, *[StructField(n, t) for n, t in zip(added, types, strict=False)]])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return inner.mapInArrow(_label(shared, f"c{names.index(text_col)}", spans), schema).toDF(*names, *added)
