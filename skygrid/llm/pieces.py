"""SentencePiece encoding and decoding through a table of distinct words.

In the model's normalised text every blank is a marker, and no piece of the vocabulary has a
marker behind another character.  So the ids of a text are those of its marked words, one
after the other.  Each distinct word is segmented once, and the ids are put in the words'
places.  The table of the most frequent words is made from all texts and sent to every task;
a rarer word is segmented by the task that meets it, once for all texts that the task holds
at a time.  Texts never travel.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import column_bytes, row_slices, saved, ship
from skygrid.sources.tables import load

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
# Words in the table that all tasks share, at most, and their longest length in characters.
SHARED_WORDS = 300_000
SHARED_CHARS = 40
# Bytes of text whose words are looked up together.
SLICE_BYTES = 8 << 20


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` and the number of words of each text.

    A word stands for one marker and what follows it up to the next character with a marker
    in front; further markers of a run are kept as its first characters.  An empty text has no words."""
    texts = pc.replace_substring(texts.fill_null(""), MARKER, " ")
    # The encoder puts a marker in front of every text that is not empty.
    texts = pc.binary_join_element_wise("", texts, " ")
    texts = pc.replace_substring(pc.replace_substring(texts, "  ", f" {MARKER}"), f"{MARKER} ", MARKER * 2)
    words = pc.split_pattern(texts, " ")
    length = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = words.flatten()
    # Nothing stands before a text's first marker; an empty text is that marker alone.
    first = np.cumsum(length) - length
    empty = pc.equal(pc.binary_length(texts), 1).to_numpy(zero_copy_only=False)
    keep = np.ones(len(flat), bool)
    keep[first] = False
    keep[first[empty] + 1] = False
    return flat.filter(pa.array(keep)), length - 1 - empty


class Segmenter:
    """A SentencePiece model whose pieces never cross from a word into the next marker."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.blank = self.model.piece_to_id(MARKER)

    def check(self) -> None:
        """Fail unless the ids of a text are those of its words in this vocabulary."""
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if MARKER in piece.lstrip(MARKER):
                raise ValueError(f"piece {piece!r} crosses a word's end, so words cannot be segmented apart")
        if self.model.encode("a  b ") != self.words(pa.array(["a", f"{MARKER}b", ""])).flatten().to_pylist():
            raise ValueError("the model changes white space, so words cannot be segmented apart")

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with its marker."""
        # The encoder adds the marker, but not to an empty string.
        ids = [x or [self.blank] for x in self.model.encode(words.to_pylist(), num_threads=1)]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, known: pa.Array, known_ids: pa.Array, end: bool) -> pa.Array:
        """The ids of each text; ``known`` words have their ids in ``known_ids``."""
        words, n = marked_words(texts)
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=known)
        fresh = self.words(coded.dictionary.filter(place.is_null()))
        table = pa.concat_arrays([known_ids, fresh, pa.array([[self.model.eos_id()]] if end else [[]], known_ids.type)])
        place, new = place.fill_null(-1).to_numpy().astype(np.int64), place.is_null().to_numpy(zero_copy_only=False)
        place[new] = len(known) + np.arange(int(new.sum()))
        # An end follows each text's last word.
        of_word = np.full(len(words) + len(n), len(table) - 1)
        of_word[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = place[coded.indices.to_numpy()]
        ids = table.take(pa.array(of_word))
        sizes = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(sizes[np.append(0, np.cumsum(n + 1))], pa.int32()), ids.flatten())


def _slices(column: pa.Array):
    for a, b in row_slices(column_bytes(column)[1], SLICE_BYTES):
        yield column.slice(a, b - a)


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def word_table(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each distinct word occurs in all texts."""
    ship(docs.sparkSession)

    def count(batches):
        for batch in batches:
            for texts in _slices(batch.column(0)):
                found = marked_words(texts)[0].value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", end: bool = True) -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): what the sentencepiece library returns
    for ``text``, followed by the end id if ``end``.

    A null text counts as an empty one, which has no ids but the end.  Texts of any length
    are encoded whole, repeated rows each for themselves.  Strings of control pieces are
    ordinary text.  A column that is already named ``ids`` is replaced.  A vocabulary with
    pieces that cross a word's end is refused."""
    spark = docs.sparkSession
    ship(spark)
    model = _model_bytes(model_file)
    Segmenter(model).check()
    sent = spark.sparkContext.broadcast(model)

    def segment(batches):
        own = Segmenter(sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), own.words(batch.column("word"))], ["word", "ids"])

    counted = word_table(docs, text).where((F.col("n") > 1) & (F.length("word") <= SHARED_CHARS))
    frequent = saved(counted.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).select("word"), "frequent-words")
    table = frequent.repartition("word").mapInArrow(segment, "word string, ids array<int>").toArrow().combine_chunks()
    known = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
    known = spark.sparkContext.broadcast([known[0].cast(pa.string()), known[1].cast(pa.list_(pa.int32()))])
    docs = docs.drop(ids)

    def run(batches):
        own = Segmenter(sent.value)
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(text)):
                found = own.encode(texts, *known.value, end)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(texts)).columns, found], [*batch.schema.names, ids])
                at += len(texts)

    return docs.mapInArrow(run, docs.withColumn(ids, F.array().cast("array<int>")).schema)


def decode(docs: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with a string column ``decoded``: the text that the library makes of ``ids``.

    Null or no ids give an empty text; ids outside the vocabulary fail.  A column that is
    already named ``decoded`` is replaced."""
    spark = docs.sparkSession
    ship(spark)
    sent = spark.sparkContext.broadcast(_model_bytes(model_file))
    docs = docs.drop(decoded)

    def run(batches):
        model = Segmenter(sent.value).model
        for batch in batches:
            texts = [model.decode(x.as_py() or []) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded])

    return docs.mapInArrow(run, docs.withColumn(decoded, F.lit("")).schema)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document.

    The model is read from ``tokenizer_dir``, by default the folder that the environment
    variable TOKENIZER_DIR names."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode(load(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
