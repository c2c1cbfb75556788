"""SentencePiece encoding and decoding as joins with the piece table.

The text's words are encoded once each. A word's substrings of bounded length are
exploded and joined with the vocabulary; the matches are the edges of its lattice. They
are grouped by word and folded with Spark's ``aggregate``: from the best score down, an
edge over exactly two present pieces merges them. That is how a BPE model encodes, so
the ids equal the SentencePiece library's. (A Viterbi fold fits unigram models only.)

The fold's cost grows with the square of a word's length. Words over ``LONG_WORD``
characters, such as encoded data or text written without spaces, merge the same pairs in
the same order from a heap instead. They are cut only between letters that no piece holds
side by side, where nothing can merge.

Characters without a piece fall back to their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.session import run_dir, write_step

SPACE = "▁"
LONG_WORD = 512

#: Which places of the word are piece ends: edges merge what lies between their ends if it is two pieces.
MERGE = """aggregate(edges, repeat('1', length(word) + 1), (cuts, e) -> if(
    substring(cuts, e.i + 1, 1) = '1' AND substring(cuts, e.j + 1, 1) = '1'
    AND length(replace(substring(cuts, e.i + 2, e.j - e.i - 1), '0', '')) = 1,
    overlay(cuts PLACING repeat('0', e.j - e.i - 1) FROM e.i + 2), cuts))"""


class Vocabulary:
    """The piece table of a SentencePiece BPE model with byte fallback."""

    def __init__(self, spark, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        rows = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in plain]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(len(p) for p, _, _ in rows)
        self.table = {piece: (-score, i) for piece, i, score in rows}
        self.pieces = spark.createDataFrame(rows, "piece string, id int, score double")
        self.spelling = self.pieces.select("id", F.hex(F.encode("piece", "utf-8")).alias("hex")).union(
            spark.createDataFrame([(i, f"{b:02X}") for b, i in enumerate(self.bytes)], "id int, hex string"))


def _words(text: Column) -> Column:
    """Runs of spaces with the letters after them."""
    spaced = F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))
    pattern = f"{SPACE}*+[^{SPACE}]++|{SPACE}++"
    return F.when(F.length(text) > 0, F.regexp_extract_all(spaced, F.lit(pattern), F.lit(0)))


def merge(word: str, table: dict[str, tuple[float, int]]) -> list[str]:
    """Pieces of a word: the neighbours that make the best piece merge first, of equal ones the leftmost."""
    size = len(word)
    ends, before, heap = list(range(1, size + 1)), list(range(-1, size - 1)), []

    def offer(i: int) -> None:
        j = ends[i]
        if j < size and (piece := table.get(word[i:ends[j]])):
            heappush(heap, (piece[0], i, j, ends[j]))

    for i in range(size):
        offer(i)
    while heap:
        _, i, j, end = heappop(heap)
        if ends[i] != j or ends[j] != end:
            continue
        ends[i], ends[j] = end, 0
        if end < size:
            before[end] = i
        offer(i)
        if i:
            offer(before[i])
    pieces, i = [], 0
    while i < size:
        pieces.append(word[i:ends[i]])
        i = ends[i]
    return pieces


def _merge_words(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, byte_ids = shared.value
        joined = {piece[k:k + 2] for piece in table for k in range(len(piece) - 1)}
        for batch in batches:
            for row, place, word in zip(*batch.columns, strict=True):
                text, ids, start = word.as_py(), [], 0
                for end in range(1, len(text) + 1):
                    if end == len(text) or text[end - 1:end + 1] not in joined:
                        for piece in merge(text[start:end], table):
                            ids += [table[piece][1]] if piece in table else [byte_ids[b] for b in piece.encode()]
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()]), pa.array([place.as_py()], pa.int32()), pa.array([ids], pa.list_(pa.int32()))],
                    ["row", "place", "ids"])
    return run


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word`` and its ``ids`` for each distinct ``word``, by the fold."""
    spans = (
        words.select("word").distinct()
        .select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("i"))
        .select("word", "i", F.explode(F.sequence(
            F.col("i") + 1, F.least(F.length("word"), F.col("i") + vocabulary.longest))).alias("j"))
        .withColumn("piece", F.expr("substring(word, i + 1, j - i)"))
    )
    single = F.expr("j = i + 1")
    edges = spans.join(F.broadcast(vocabulary.pieces), "piece", "left").where(F.col("id").isNotNull() | single)
    lattice = edges.groupBy("word").agg(
        F.array_sort(F.collect_list(F.when(~single, F.struct((-F.col("score")).alias("cost"), "i", "j")))).alias("edges"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("i", "j"), "id"))).alias("id_of"),
    )
    letters = F.expr("""transform(sequence(1, size(at) - 1), k -> named_struct(
        'id', id_of[named_struct('i', at[k - 1], 'j', at[k])],
        'hex', hex(encode(substring(word, at[k - 1] + 1, at[k] - at[k - 1]), 'utf-8'))))""")
    return (
        lattice.withColumn("cuts", F.expr(MERGE))
        .withColumn("at", F.expr("filter(sequence(0, length(word)), p -> substring(cuts, p + 1, 1) = '1')"))
        .withColumn("letters", letters)
        .withColumn("byte_ids", F.array(*[F.lit(i) for i in vocabulary.bytes]))
        .select("word", F.expr("""flatten(transform(letters, x -> if(x.id IS NOT NULL, array(x.id), transform(
            sequence(1, length(x.hex), 2), b -> byte_ids[cast(conv(substring(x.hex, b, 2), 16, 10) AS int)]))))""").alias("ids"))
    )


def encode(texts: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """All rows with the ``ids`` of their text and a number ``row`` of their own.

    Null and empty texts have no ids. Rows that repeat stay apart. Input columns
    named ``ids`` or ``row`` are replaced. The rows are written to the shared folder once, numbered,
    so that their words find back to them.
    """
    texts = texts.drop("ids", "row")
    names = texts.columns
    rows = write_step(
        texts.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("row", F.monotonically_increasing_id()),
        run_dir(texts.sparkSession, "pieces"), "rows")
    words = rows.select("row", F.posexplode(_words(F.col(f"c{names.index(text_col)}"))).alias("place", "word"))
    short, long = words.where(F.length("word") <= LONG_WORD), words.where(F.length("word") > LONG_WORD)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary.table, vocabulary.bytes))
    encoded = (
        short.join(encode_words(short, vocabulary), "word").select("row", "place", "ids")
        .union(long.mapInArrow(_merge_words(shared), "row long, place int, ids array<int>"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("words"))
        .select("row", F.flatten("words.ids").alias("ids"))
    )
    placed = rows.join(encoded, "row", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    return placed.select(*rows.columns, "ids").toDF(*names, "row", "ids")


def decode(tokens: DataFrame, vocabulary: Vocabulary, key: str = "row", ids_col: str = "ids") -> DataFrame:
    """``key`` and the ``decoded`` text of each row's ids; keys must differ.

    No ids give an empty text. Ids outside the vocabulary are
    skipped; bytes that aren't UTF-8 become replacement characters.
    """
    spelled = (
        tokens.select(key, F.posexplode_outer(ids_col).alias("place", "id"))
        .join(F.broadcast(vocabulary.spelling), "id", "left")
        .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "hex"))).alias("parts"))
    )
    text = F.translate(F.decode(F.unhex(F.array_join("parts.hex", "")), "utf-8"), SPACE, " ")
    return spelled.withColumn("decoded", text).select(key, F.expr("substring(decoded, 2)").alias("decoded"))
