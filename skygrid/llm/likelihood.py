"""Log-likelihood of whole documents under a recurrent language model.

Word counts come from all training documents.  The model in `gru` predicts the most frequent
words and one mark for all others; such a word then has its share of the others' counts.
The model learns from all words of every training document: tasks train on their share of
the texts in parallel, and their weights are averaged after each round.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import batch_slices, id_remainder, saved, share, shared, ship
from skygrid.llm.gru import Gru
from skygrid.sources.tables import load

ROUNDS = 3
# Words that one task trains on in a round, at least.  The longest texts run on when the others
# have ended, which costs a small share more than a large one.
SHARE = 2_560_000
# The model knows this many of the most frequent words.
VOCABULARY = 1_023
# Counts of the most frequent words are broadcast; rarer ones are joined.
FREQUENT = 200_000
# Bytes of text that a task encodes, and scores, at a time.
SLICE_BYTES = 2 << 20
SCORE_BYTES = 8 << 20
# Stands for the end of a text among the words.
END = b""


def _words(text) -> list[bytes]:
    return (text.as_py() or "").encode().lower().split()


def _numbers(words: list[bytes], place: dict[bytes, int], other: int) -> np.ndarray:
    return np.fromiter(map(place.get, words, repeat(other)), "<i4", len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts of ``docs``, with one end for each."""
    ship(docs.sparkSession)

    def count(batches):
        for batch in batches:
            seen = Counter()
            for text in batch.column("text"):
                seen.update(_words(text))
            seen[END] += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _train(docs: DataFrame, place: dict[bytes, int], shares: np.ndarray) -> Gru:
    """``place`` has the ids of the words that the model knows; 0 is any other.  Training
    begins with the words' ``shares`` of all words."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(place)

    def encode(batches):
        place = known.value
        for batch in batch_slices(batches, "text", SLICE_BYTES):
            ids = [_numbers([*_words(text), END], place, 0) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], ["key", "n", "ids"])

    texts = saved(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(encode, "key long, n long, ids binary"), "training-texts")
    model = Gru.expecting(shares)
    # A task's share grows with the weights that it returns.
    tasks = max(1, (texts.agg(F.sum("n")).first()[0] or 0) // ROUNDS // max(SHARE, len(model.flat()) // 4))
    for turn in range(ROUNDS):
        start, rate = share(spark, model), 0.2 / (1 + 2 * turn)

        def learn(batches, start=start, rate=rate):
            own = shared(start)
            n = own.fit((np.frombuffer(x.as_py(), "<i4") for batch in batches for x in batch.column("ids")), rate)
            if n:
                for i, part in enumerate(np.array_split(own.flat(), 16)):
                    yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([float(n)]), pa.array([part.astype("<f4").tobytes()])], ["part", "n", "weights"])

        def average(batches):
            total, sums = Counter(), {}
            for batch in batches:
                for row in batch.to_pylist():
                    total[row["part"]] += row["n"]
                    sums[row["part"]] = sums.get(row["part"], 0) + row["n"] * np.frombuffer(row["weights"], "<f4").astype(float)
            parts = list(sums)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([float(total[p]) for p in parts], pa.float64()), pa.array([(sums[p] / total[p]).astype("<f4").tobytes() for p in parts], pa.binary())], ["part", "n", "weights"])

        kind = "part long, n double, weights binary"
        mine = texts.where(F.pmod("key", F.lit(ROUNDS)) == turn).repartitionById(tasks, F.pmod(F.xxhash64("key"), F.lit(tasks)).cast("int"))
        # Long texts begin first, so that none is left to run alone.
        parts = mine.sortWithinPartitions(F.desc("n"), "key").mapInArrow(learn, kind).repartition("part").mapInArrow(average, kind).collect()
        if parts:
            model = model.with_flat(np.concatenate([np.frombuffer(r["weights"], "<f4") for r in sorted(parts, key=lambda r: r["part"])]))
    return model


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Counts and log10 probabilities of each text of ``docs``, learned from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Words are what
    white space separates, with A-Z lower-cased, and every text has an end; a null text is
    its end alone.  ``base_score`` comes from the smoothed word counts.  ``score`` is the
    recurrent model's; its probabilities, too, sum to one over all words and one unseen.
    Without training texts both are 0, as the one unseen word is then certain."""
    spark = docs.sparkSession
    ship(spark)
    counts = saved(word_counts(training), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = [(bytes(r["word"]), r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    size = math.log10(total + kinds + 1)
    vocabulary = top[:VOCABULARY]
    other = (total + kinds + 1 - sum(n + 1 for _, n in vocabulary)) / (total + kinds + 1)
    shares = np.array([other] + [(n + 1) / (total + kinds + 1) for _, n in vocabulary])
    model = _train(training, {w: i for i, (w, _) in enumerate(vocabulary, 1)}, shares)
    known = len(vocabulary)
    sent = share(spark, (model, {w: i for i, (w, _) in enumerate(top)}, np.log10(np.array([n + 1 for _, n in top], float))))

    def run(batches):
        model, place, logs = shared(sent)
        for batch in batch_slices(batches, "text", SCORE_BYTES):
            ids, lengths, rest = [], [], []
            for text in batch.column("text"):
                words = [*_words(text), END]
                ids.append(_numbers(words, place, -1))
                rest.append([words[i] for i in np.flatnonzero(ids[-1] < 0)])
                lengths.append(len(words))
            lengths = np.array(lengths, np.int64)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            text = np.repeat(np.arange(len(lengths)), lengths)
            log = np.where(flat >= 0, np.append(logs, 0)[flat], 0)
            outside = (flat < 0) | (flat >= known)
            sums = [np.bincount(text, x, len(lengths)) for x in (flat >= 0, log, log * outside, outside)]
            likely = model.score(np.where(outside, 0, flat + 1), lengths) / math.log(10)
            arrays = [batch.column("doc_id"), pa.array(lengths), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]), pa.array(likely), pa.array(rest, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "n_tokens", "n_known", "logs", "other_logs", "n_other", "likely", "rest"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Texts of similar length are scored side by side.
    scored = docs.select("doc_id", "text").sortWithinPartitions(F.desc(F.octet_length("text"))).mapInArrow(run, f"doc_id {id_type}, n_tokens long, n_known long, logs double, other_logs double, n_other double, likely double, rest array<binary>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(F.count(F.lit(1)).alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    rare_n, rare_logs = F.coalesce("rare", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + rare_n).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * size).alias("base_score"),
        (F.col("likely") + F.col("other_logs") + rare_logs - F.col("n_other") * (size + math.log10(other))).alias("score") if total else F.lit(0.0).alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    return score(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
