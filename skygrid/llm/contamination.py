"""Benchmark decontamination: which documents repeat passages of test items.

Both sides are normalised to words.  Every run of ten words of an item is a window; the
distinct windows are broadcast as a hash table under their n-gram hashes.  Every run of as
many words of a document probes it, and a hit counts only if the words are the same.
Everything is a DataFrame expression: one scan of the documents and one shuffle of hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import BROADCAST_ROWS, saved, small_side, text_key
from skygrid.sources.tables import load

WINDOW_WORDS = 10
# Between words: every ASCII character but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of ``text`` with A-Z lower-cased; none for a null."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.split(lower, SEPARATORS)
    return F.array_remove(parts, "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``length, window, item_ids`` for every distinct window of the items.

    An item with fewer words than ``size`` is one window; one without words has none.
    Items without an id count for hits but are not listed."""
    w = items.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    w = w.withColumn("length", F.least(F.size("w"), F.lit(size)))
    runs = F.transform(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1), lambda i: F.slice("w", i, F.col("length")))
    return w.select("item_id", "length", F.explode(runs).alias("window")).groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids"))


def find(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hits of the items' windows in each document of ``docs`` (doc_id, text).

    Returns ``doc_id, text_key, n_words, spans, item_ids``: ``spans`` are the starts (from
    1) and lengths of hit windows in words, in order; ``item_ids`` are the items found.
    There is one row per row of ``docs``; a null or empty text has no words and no hits.
    Texts of any length are searched whole, repeated rows each get their row, and other
    columns are ignored.  Beyond ``broadcast_rows`` windows, hashes are joined by a shuffle."""
    windows = item_windows(items, size).withColumn("gram", F.xxhash64("window"))
    # The run of no words in front of every document finds this row, so that none is lost.
    itself = windows.sparkSession.createDataFrame([(0, [], [], 0)], windows.schema)
    windows = saved(windows.unionByName(itself), "contamination-windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]

    # Every expression up to the aggregation compiles to one loop over the words; otherwise
    # a document's words would be copied for each of them.
    texts = docs.select("doc_id", text_key("text").alias("text_key"), words("text").alias("w"))
    places = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("w"))).alias("start"))
    tried = F.when(F.col("start") == 0, F.array(F.lit(0))).otherwise(F.array(*[F.lit(n) for n in lengths if n]).cast("array<int>"))
    runs = places.select("*", F.explode(tried).alias("length")).where(F.col("start") + F.col("length") <= F.size("w") + 1)
    run = F.slice("w", F.greatest("start", F.lit(1)), F.col("length"))
    grams = runs.withColumn("gram", F.when(F.col("start") == 0, F.lit(0)).otherwise(F.xxhash64(run)))
    if windows.count() > broadcast_rows:
        return _find_by_shuffle(docs, grams, windows)

    whole = F.col("start") == 0
    hits = grams.join(F.broadcast(windows), ["length", "gram"]).where(whole | (run == F.col("window")))
    hits = hits.select("doc_id", "text_key", whole.alias("whole"), F.when(whole, F.size("w")).alias("n_words"), F.when(~whole, F.struct("start", "length")).alias("span"), "item_ids")
    found = hits.groupBy("doc_id", "text_key").agg(
        F.sum(F.col("whole").cast("int")).alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )
    return found.select("doc_id", "text_key", "n_words", "spans", "item_ids", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def _find_by_shuffle(docs: DataFrame, grams: DataFrame, windows: DataFrame) -> DataFrame:
    """``find`` with more windows than can be broadcast.

    Only places and hashes meet the windows in a shuffle; what they find is then joined to
    the documents once and compared with their words."""
    same = grams.where("start > 0").select("doc_id", "text_key", "start", "length", "gram").join(windows, ["length", "gram"])
    same = same.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(F.collect_set(F.struct("start", "length", "window", "item_ids")).alias("tried"))
    texts = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    joined = texts.join(same, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").withColumn("w", words("text"))
    right = F.filter(F.coalesce("tried", F.array()), lambda x: F.slice("w", x["start"], x["length"]) == x["window"])
    return joined.withColumn("right", right).select(
        "doc_id", "text_key", F.size("w").cast("long").alias("n_words"),
        F.array_sort(F.transform("right", lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))).alias("spans"),
        F.array_distinct(F.flatten(F.transform("right", lambda x: x["item_ids"]))).alias("item_ids"),
    )


def covered(spans: Column) -> Column:
    """Words inside any of ``spans``, which are in order of their starts."""
    def step(seen, span):
        end = span["start"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step)["n"].cast("long")


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no window with any item, with all their columns."""
    hit = find(docs, items, size).where(F.size("spans") > 0).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    hit = small_side(saved(hit, "contamination-hits"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (text_key("text") == hit["hit_key"]), "left_anti")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words lie in passages of benchmark items, and
    how many items and which (as a digest of their sorted ids) it repeats."""
    found = find(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    n_hit = covered(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
