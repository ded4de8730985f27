"""How document filters interact: what each of them removes in every order.

Each filter has a table of the ids that fail it.  What a chain of filters leaves depends only
on the set of filters applied, so the tables are joined for sets, not for orders: for every
set and every further filter, a left-anti join of the filter's ids with those that failed the
set gives its removals, and a left-semi join the failures that were gone before.  Survivors
are left-anti joins, too.  Only ids and short facts take part; texts are read once.
"""

from __future__ import annotations

import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.llm.common import saved, ship, small_side
from skygrid.plans.workspace import run_dir
from skygrid.sources.tables import load

# The filters of `document_failures`: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = re.compile(r"[#$%&*|]")
_BLANK = re.compile(r"[\x20\x09-\x0D]+")
_CAPITAL = re.compile(r"[A-Z]+")
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_by_text(text: str) -> str:
    """The letters of the filters that look at one text alone and that ``text`` fails."""
    words = [w for w in _BLANK.split(text) if w]
    fails = {
        "A": len(words) < MIN_WORDS,
        "B": 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        "C": 100 * sum(map(len, _CAPITAL.findall(text))) > MAX_CAPITAL_PERCENT * len(text),
        "D": SYMBOLS.search(text) is not None,
    }
    return "".join(k for k, failed in fails.items() if failed)


def document_failures(docs: DataFrame) -> DataFrame:
    """``row, doc_id, lang, fails`` for each row of ``docs`` (doc_id, text, lang).

    ``row`` numbers the rows, ``fails`` has the letters of the failed filters.  A null text
    counts as empty.  A text fails E if the same text has a smaller doc_id somewhere; a null
    id is the smallest, and rows with equal id and text do not fail for each other."""
    ship(docs.sparkSession)

    def look(batches):
        for batch in batches:
            fails = [failed_by_text(x.as_py() or "") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(fails, pa.string())], [*batch.drop_columns(["text"]).schema.names, "fails"])

    text = F.coalesce("text", F.lit(""))
    # Two hashes tell texts apart.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", F.xxhash64(text).alias("one"), F.xxhash64(F.lit("other"), text).alias("two"), "text")
    rows = saved(rows.mapInArrow(look, rows.drop("text").withColumn("fails", F.lit("")).schema), "filter-facts")
    # The table of copied texts is small beside the rows; a text's many copies meet one row of it.
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id"))
    last = F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id"))
    copied = rows.groupBy("one", "two").agg(first.alias("first"), last.alias("last")).where("first < last").drop("last")
    copied = small_side(saved(copied, "copied-texts"))
    own = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")
    later = F.coalesce(own > F.col("first"), F.lit(False))
    return rows.join(copied, ["one", "two"], "left").select("row", "doc_id", "lang", F.concat("fails", F.when(later, "E").otherwise("")).alias("fails"))


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A table made from the number of filters alone, for broadcasting."""
    columns = [pa.array(x, pa.string() if isinstance(x[0], str) else pa.int32()) for x in zip(*rows, strict=True)]
    return F.broadcast(spark.createDataFrame(pa.table(columns, names)))


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order of ``filters`` (one letter each).

    ``rows`` has ``row`` (unique), ``part``, ``fails`` (letters of the failed filters) and the
    booleans ``good`` and ``toxic``.  Returns, for each part, order and step (from 1), zeros
    included: ``kept`` after the step, ``removed`` in it, ``redundant`` failures of rows that
    were gone already, ``unique_fails`` of rows that fail this filter alone, good and toxic
    rows lost in it, and ``shapley``: the filter's removals summed over all orders.  There is
    no part without rows, so an empty table gives none."""
    spark = rows.sparkSession
    rows = saved(rows.select("row", "part", "fails", "good", "toxic"), "filtered-rows")
    path = run_dir(spark, "failing-ids")
    letters = F.filter(F.array(*map(F.lit, filters)), lambda x: F.contains(F.col("fails"), x))
    failing = rows.select(F.explode(letters).alias("filter"), "row", "part", "good", "toxic")
    failing.write.partitionBy("filter").parquet(path)
    # One table of failing ids for each filter, read here side by side.
    failing = spark.read.schema(failing.schema).parquet(path)
    sets = range(1 << len(filters))
    applied = _table(spark, [(f, s) for i, f in enumerate(filters) for s in sets if s >> i & 1], ["filter", "set"])
    pending = _table(spark, [(f, s) for i, f in enumerate(filters) for s in sets if not s >> i & 1], ["filter", "set"])

    # Ids that a set of filters has removed, and those that fail a filter applied after it.
    gone, after = failing.join(applied, "filter").select("set", "row"), failing.join(pending, "filter")
    key, one = ["set", "row"], F.count(F.lit(1))
    removed = after.join(gone, key, "left_anti").groupBy("part", "set", "filter").agg(one.alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    redundant = after.join(gone, key, "left_semi").groupBy("part", "set", "filter").agg(one.alias("redundant"))
    # Rows that fail nothing survive every set.
    clean, dirty = rows.where("fails = ''"), rows.where("fails <> ''").select("row", "part")
    left = dirty.select(F.explode(F.array(*map(F.lit, sets))).alias("set"), "*").join(gone, key, "left_anti").groupBy("part", "set").agg(one.alias("left"))
    clean = clean.groupBy("part").agg(one.alias("clean"))

    steps = []
    for order in permutations(filters):
        before = 0
        for step, f in enumerate(order, 1):
            bit = 1 << filters.index(f)
            steps.append(("".join(order), step, f, before, before | bit, len(sets) - 1 - bit))
            before |= bit
    steps = _table(spark, steps, ["filter_order", "step", "filter", "set", "with_it", "others"])
    removed = saved(removed, "filter-removals")
    alone = removed.select("part", F.col("set").alias("others"), "filter", F.col("removed").alias("unique_fails"))
    table = saved(rows.select("part").distinct(), "filter-parts").join(steps)
    table = table.join(removed, ["part", "set", "filter"], "left").join(redundant, ["part", "set", "filter"], "left").join(alone, ["part", "others", "filter"], "left")
    table = table.join(left.withColumnRenamed("set", "with_it"), ["part", "with_it"], "left").join(clean, "part", "left")
    table = table.withColumn("kept", F.coalesce("left", F.lit(0)) + F.coalesce("clean", F.lit(0)))
    table = table.select("part", "filter_order", "step", "filter", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS])
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five document filters, by language.

    A document without a language is in the part with the empty name.  A document is good or
    toxic if any of its labels says so."""
    found = document_failures(load(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    labels = load(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    return audit(found.join(labels, "doc_id", "left").select("row", F.coalesce("lang", F.lit("")).alias("part"), "fails", *known))
