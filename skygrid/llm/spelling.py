"""Groups of spelling variants: words one letter apart, by pivotal bigrams.

All bigrams stand in one order, rarest first.  A word's prefix is its three rarest bigrams (and
their repeats), and dynamic programming picks the two disjoint ones of least total frequency as
its pivots.  One changed letter breaks at most one of two disjoint bigrams, so of two near words
the one whose prefix ends earlier has an unbroken pivot in the other's prefix.  All letters to
one side of that pivot are then the same and in place, which fixes its position; and of the letters to the other
side, where the change is, one half is the same.  Words that agree in this are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import column_bytes, row_slices, saved, ship
from skygrid.sources.tables import load

MIN_LETTERS = 5
MIN_COUNT = 3
# One of so many words of a text loses a letter.
SLIP = 97
# A word's form is at least this many times as frequent.
FORM_RATIO = 2
# The most frequent bigrams, whose order follows their counts; all others are rarer.
RANKED_BIGRAMS = 100_000
RUN = re.compile("[A-Za-zÀ-ÿ]+")
SLICE_BYTES = 4 << 20
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def slipped(doc_id, words: Counter, slip: int = SLIP):
    """The words of a text with their counts; a letter is missing where ``slip`` divides the
    checksum of the id and the word."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for word, n in words.items():
        h = zlib.crc32(word.encode(), start)
        if h % slip == 0:
            word = word[: h % len(word)] + word[h % len(word) + 1 :]
        yield word, n


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts of ``docs`` (doc_id, text), A-Z lower-cased, with slips.

    A null text has no words, a null id reads ``None``.  Repeated rows count each time."""
    ship(docs.sparkSession)

    def count(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for a, b in row_slices(column_bytes(texts)[1], SLICE_BYTES):
                seen = Counter()
                for doc_id, text in zip(ids[a:b], texts[a:b], strict=True):
                    for word, n in slipped(doc_id.as_py(), Counter(RUN.findall((text.as_py() or "").translate(_LOWER)))):
                        seen[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The places of the two disjoint bigrams of least total ``cost``; ``places`` are in order.

    The best pair that ends here is this bigram with the cheapest one before it."""
    best, one, behind = None, None, 0
    for place, own in zip(places, cost, strict=True):
        while places[behind] + 2 <= place:
            one = min(one or (cost[behind], places[behind]), (cost[behind], places[behind]))
            behind += 1
        if one and (best is None or one[0] + own < best[0]):
            best = (one[0] + own, one[1], place)
    return best[1:]


def _sides(word: str, place: int):
    """What a word near ``word`` shares with it if the bigram at ``place`` is unbroken: the
    letters up to its end or from its start on, and half of the others."""
    for side, whole, rest in (("<", word[: place + 2], word[place + 2 :]), (">", word[place:], word[:place])):
        # The shorter of the two rests has as many letters as this one, or one less.
        for size in range(max(0, len(rest) - 1), len(rest) + 1):
            half = size // 2
            yield f"{side}{whole} {size}<{rest[:half]}"
            yield f"{side}{whole} {size}>{rest[len(rest) - size + half :]}"


def ranked(counts: list[tuple[str, int]]) -> dict[str, tuple[int, int]]:
    """Each bigram's place, from 1 for the rarest, and count; ``counts`` begin with the largest."""
    return {gram: (place, n) for place, (gram, n) in enumerate(reversed(counts), 1)}


def signatures(word: str, rank: dict[str, tuple[int, int]]) -> tuple[int, list[str], list[str]]:
    """Where the last bigram of ``word``'s prefix stands in the order of all bigrams, what the
    word's pivots ask for and what its prefix offers.

    Bigrams without a rank come first, by their code points."""
    found = [rank.get(word[i : i + 2], (0, 0)) for i in range(len(word) - 1)]
    order = [place << 42 | ord(a) << 21 | ord(b) for (place, _), a, b in zip(found, word, word[1:], strict=False)]
    last = sorted(order)[2]
    prefix = [i for i, x in enumerate(order) if x <= last]
    asked = pivots(prefix, [found[i][1] for i in prefix])
    return last, [x for i in asked for x in _sides(word, i)], [x for i in prefix for x in _sides(word, i)]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all ordered pairs of ``words`` (word, n) that differ by
    one inserted, deleted or replaced code point.

    Words are distinct and have at least four code points; shorter ones are left out."""
    spark = words.sparkSession
    ship(spark)
    words = words.where(F.length("word") > 3).select("word", "n")
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    top = grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(RANKED_BIGRAMS).collect()
    rank = spark.sparkContext.broadcast(ranked([(r["gram"], r["count"]) for r in top]))

    def sign(batches):
        for batch in batches:
            signed = [signatures(w, rank.value) for w in batch.column("word").to_pylist()]
            columns = [pa.array([x[i] for x in signed], kind) for i, kind in enumerate((pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["word", "n", "last", "asked", "offered"])

    signed = words.mapInArrow(sign, "word string, n long, last long, asked array<string>, offered array<string>")
    # Keys meet as hashes; words whose hashes agree by chance fail the comparison.
    keys = [F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in ("asked", "offered")]
    signed = saved(signed.select("word", "n", "last", *keys), "word-signatures")
    asking = signed.select(F.explode("asked").alias("key"), "word", "n", "last")
    offering = signed.select(F.explode("offered").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"))
    near = (F.col("last") <= F.col("other_last")) & (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = saved(asking.join(offering, (asking["key"] == offering["key"]) & near).select("word", "n", "other", "other_n").distinct(), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n")).distinct()


def variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (word, n).

    A word's form is its most frequent near word (the first in code-point order among equals)
    if that is at least ``ratio`` times as frequent; its root is the end of the chain of forms."""
    if ratio < 2:
        raise ValueError("forms could go round in circles")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.select("word", "n").join(near, "word", "left")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best.other")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")), "word-forms")
    # Every round doubles the steps that a word has taken; counts double with each step.
    roots = found.select("word", F.col("form").alias("root")).where("root is not null")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words that occur at least three times in all documents."""
    counts = word_counts(load(spark, tables_dir, "documents"))
    words = counts.where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS))
    return variants(saved(words, "counted-words"))
