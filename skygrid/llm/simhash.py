"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The Manhattan
distance of two embeddings never exceeds the number of differing bits, so linked
fingerprints lie close together there.  A grid finds them: the segments form seven blocks, and
four differences leave at least three blocks alike, so every link shares a cell of one of
the 35 grids over three blocks.  Within a cell the Manhattan bound discards most candidates
and the rest are compared bit by bit.  A cell yields a spanning forest, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.common import free_name, saved, ship, small_side, text_key
from skygrid.llm.components import components
from skygrid.sources.tables import load

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks of the grid beyond those that differences can touch.
ALIKE = 3
# Members of a cell that one task compares at a time.
PART_ROWS = 20_000
_COUNTS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit majority of the shingle hashes of ``text``; 0 without words."""
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    n = max(1, len(parts) - words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist(), strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[a : a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fp`` for each row of ``docs``; a null text has no words."""
    ship(docs.sparkSession)

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint((x.as_py() or "").encode(), words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(fps.view(np.int64))], ["doc_id", "text_key", "fp"])

    rows = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, fp long")


def segment_counts(fps: np.ndarray) -> np.ndarray:
    """Bits set in each two-bit segment, two bits per count."""
    return (fps & _COUNTS) + ((fps >> np.uint64(1)) & _COUNTS)


def _grids(max_bits: int) -> list[np.uint64]:
    """Masks over the segment counts: every choice of ``ALIKE`` blocks."""
    edges = np.linspace(0, 32, max_bits + ALIKE + 1).astype(int)
    blocks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    return [np.uint64(sum(x)) for x in combinations(blocks, ALIKE)]


def forest(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect all fingerprints joined by chains of near ones.

    A linked fingerprint leaves the rest at once, so tight groups of any size are cheap."""
    links, rest = [], fps
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            differ = segment_counts(rest) ^ segment_counts(one[None])
            # Counts are 0, 1 or 2: their XOR is 1 or 3 for a difference of one and 2 for two.
            high = differ >> np.uint64(1)
            near = np.bitwise_count((differ | high) & _COUNTS) + np.bitwise_count(high & ~differ & _COUNTS) <= max_bits
            near[near] = np.bitwise_count(rest[near] ^ one) <= max_bits
            links += [(int(x), int(one.astype(np.int64))) for x in rest[near].view(np.int64)]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints of ``fps`` (fp) that join all groups."""
    ship(fps.sparkSession)
    masks = _grids(max_bits)

    def cells(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            counts = segment_counts(fp)
            for i, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(fp), i, np.int32)), pa.array((counts & mask).view(np.int64)), batch.column("fp")], ["grid", "cell", "fp"])

    members = fps.mapInArrow(cells, "grid int, cell long, fp long")
    sizes = members.groupBy("grid", "cell").count()
    crowded = small_side(saved(sizes.where(F.col("count") > PART_ROWS).select("grid", "cell", F.ceil(F.col("count") / PART_ROWS).alias("parts")), "crowded-cells"))
    # A crowded cell is cut into parts, and every pair of parts is compared by its own task.
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1)))
    dealt = members.join(crowded, ["grid", "cell"], "left").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    dealt = dealt.select("grid", "cell", "fp", "own", other).select("grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    key = ["grid", "cell", "low", "high"]

    def link(batches):
        left = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in [*key, "fp"]], 1)
            rows = rows if left is None else np.concatenate([left, rows])
            change = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            last = change[-1] if len(change) else 0
            yield from _forests(rows[:last], change[:-1], max_bits)
            left = rows[last:]
        if left is not None:
            yield from _forests(left, np.zeros(0, int), max_bits)

    grouped = dealt.repartition(*key).sortWithinPartitions(*key)
    return grouped.mapInArrow(link, "a long, b long").distinct()


def _forests(rows: np.ndarray, cuts: np.ndarray, max_bits: int):
    if not len(rows):
        return
    bounds = np.concatenate([[0], cuts, [len(rows)]])
    fps = np.ascontiguousarray(rows[:, 4]).view(np.uint64)
    links = []
    # Cells of two are most of them; they are compared together.
    sizes = np.diff(bounds)
    pair = bounds[:-1][sizes == 2]
    near = pair[np.bitwise_count(fps[pair] ^ fps[pair + 1]) <= max_bits]
    for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2], strict=True):
        links += forest(fps[a:b], max_bits)
    found = np.concatenate([np.stack([rows[near, 4], rows[near + 1, 4]], 1), np.array(links, np.int64).reshape(-1, 2)])
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_key, fp, component_id, component_key`` for each row of ``docs`` (doc_id,
    text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, and ``component_key`` the
    smallest text_key with that id among them.  Texts without words have
    fingerprint 0.  Repeated rows stay repeated; a null doc_id gets a component but is never
    its name unless nothing else is there."""
    marked = saved(fingerprints(docs, words), "fingerprints")
    first = marked.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    group = components(near_links(first.select("fp"), max_bits))
    group = saved(first.join(group.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "fingerprint-groups")
    name = group.groupBy("root").agg(F.min("first").alias("name"))
    name = name.select("root", F.col("name.doc_id").alias("component_id"), F.col("name.text_key").alias("component_key"))
    return marked.join(group.join(name, "root").select("fp", "component_id", "component_key"), "fp").select("doc_id", "text_key", "fp", "component_id", "component_key")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the
    smallest id stays, and of repeated rows one.

    Ids may be null or shared by different texts: rows are told apart by id and text, and a
    row without an id stays only if its group has none with one."""
    found = saved(near_duplicates(docs, words, max_bits), "near-duplicates")
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    names = [free_name(docs, "other_id"), free_name(docs, "other_key")]
    row = [F.col("doc_id").alias(names[0]), F.col("text_key").alias(names[1])]
    same = F.col("doc_id").eqNullSafe(F.col(names[0])) & (text_key("text") == F.col(names[1]))
    gone = found.where(~stays).select(row).distinct()
    kept = docs.join(small_side(saved(gone, "near-duplicates-gone")), same, "left_anti")
    again = saved(found.where(stays).groupBy("doc_id", "text_key").count().where("count > 1").select(row), "repeated-rows")
    if again.isEmpty():
        return kept
    once = kept.join(small_side(again), same, "left_anti")
    return once.unionByName(kept.join(small_side(again), same).dropDuplicates(names).select(docs.columns))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
