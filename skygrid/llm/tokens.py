"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout of binary
training shards.  Long texts are cut before they reach the encoder, only where the split
pattern always ends a match, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import batch_slices, ship
from skygrid.sources.tables import load

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Longer texts are cut into pieces of at least this many characters.
PIECE_CHARS = 50_000
# Bytes of text encoded and decoded at a time; a longer text stands alone.
BATCH_BYTES = 4 << 20
# The split pattern's white space.  Python's \s has four separators more.
SPACE = r"\t-\r \x85\xa0  -     　"
# A match always ends between a character that is not white space and a blank with a word
# after it or a run of white space, and before the last white space of a run that a word follows.
SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?= [^{SPACE}]|[{SPACE}]{{2}})|(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")
# A long run of white space is one match, encoded without the split pattern's look-ahead.
LONG_SPACE = re.compile(f"[{SPACE}]{{1000,}}")


def pieces(text: str, size: int = PIECE_CHARS):
    """``text`` cut at safe places into pieces of ``size`` characters or a little more, and
    long runs of white space on their own."""
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > size else ():
        # The last white space goes with the word after it.
        end = run.end() - (run.end() < len(text))
        yield from _cut(text[start : run.start()], size)
        yield text[run.start() : end]
        start = end
    yield from _cut(text[start:], size)


def _cut(text: str, size: int):
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Byte strings with their ranks from a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Encoder:
    """The rank file's encoding for texts of any length."""

    def __init__(self, data: bytes):
        import tiktoken

        ranks = read_ranks(data)
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        out = []
        for piece in pieces(text):
            encoding = self.space if LONG_SPACE.fullmatch(piece) else self.words
            out.append(np.array(encoding.encode_ordinary(piece), "<u4").tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return self.words.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _with_column(batch, name: str, column):
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encode(docs: DataFrame, ranks_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with a binary column ``tokens``: the ids of ``text``, four bytes each.

    A null text counts as empty and gives no ids.  Strings of special tokens are ordinary
    text.  A column that is already named ``tokens`` is replaced."""
    spark = docs.sparkSession
    ship(spark)
    with open(ranks_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    docs = docs.drop(tokens)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(x.as_py() or "") for x in batch.column(text)]
            yield _with_column(batch, tokens, pa.array(ids, pa.binary()))

    return docs.mapInArrow(run, docs.withColumn(tokens, F.lit(b"")).schema)


def decode(docs: DataFrame, ranks_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with a binary column ``decoded``: the raw bytes that ``tokens`` stand for.

    Bytes are returned as they are, since ids may end inside a character.  Null tokens
    give no bytes."""
    spark = docs.sparkSession
    ship(spark)
    with open(ranks_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    docs = docs.drop(decoded)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            out = [encoder.decode(x.as_py() or b"") for x in batch.column(tokens)]
            yield _with_column(batch, decoded, pa.array(out, pa.binary()))

    return docs.mapInArrow(run, docs.withColumn(decoded, F.lit(b"")).schema)


def round_trip(docs: DataFrame, ranks_file: str, text: str = "text", tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the columns of both ``encode`` and ``decode``, by one pass.

    Calling one after the other would keep two Python workers busy for every core, with the
    ranks and a batch of texts in each."""
    spark = docs.sparkSession
    ship(spark)
    with open(ranks_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    docs = docs.drop(tokens, decoded)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batch_slices(batches, text, BATCH_BYTES):
            ids = [encoder.encode(x.as_py() or "") for x in batch.column(text)]
            back = pa.array(map(encoder.decode, ids), pa.binary())
            yield _with_column(_with_column(batch, tokens, pa.array(ids, pa.binary())), decoded, back)

    return docs.mapInArrow(run, docs.withColumns({tokens: F.lit(b""), decoded: F.lit(b"")}).schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document.

    ``decoded_sha256`` equals the digest of the text's UTF-8 bytes if the round trip is
    exact.  The rank file is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode(load(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
