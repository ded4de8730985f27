"""Removal of repeated passages by a hash-compared suffix sort.

A byte goes if a 100-byte string covers it that also starts earlier in the corpus.  Anchors,
the smallest 40-byte hash of each 100-byte window, are the same wherever the string occurs,
so only the surroundings of anchors that repeat are brought together.  There the suffixes
that begin at the anchor, and the reversed text before it, are sorted by mergesort.  Two
suffixes are compared by a binary search over prefix hashes for their common extension, so
a comparison takes logarithmic time; the final order is verified on the bytes themselves.
Strings are equal where the suffixes agree long enough to both sides.

Passages that very many texts share make no large groups: tasks drop equal surroundings before
the shuffle, and a frequent anchor's surroundings are dealt out string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skygrid.llm.common import batch_slices, column_bytes, saved, ship, small_side, text_key
from skygrid.sources.tables import load

LENGTH = 100
ANCHOR = 40
BEFORE = LENGTH - ANCHOR
# Bytes hashed at a time; such arrays stay in a core's cache.
BLOCK = 1 << 15
# Surroundings sorted at a time.
SORT_ROWS = 8_000
# Surroundings in which a task looks for copies before the shuffle, and those of frequent
# anchors that it takes apart at a time.
POOL_ROWS = 100_000
POOL_BYTES = 8 << 20
# Bytes of text cut at a time.
CUT_BYTES = 4 << 20
APART_ROWS = 1_000
# At most this many anchors count as frequent; each has over SORT_ROWS places.
MAX_FREQUENT = 1_000_000
# Bits of the table that tells which anchors repeat: 16 for each, up to 32 MB.  Beyond that,
# more surroundings travel, with the same result.
MAX_BITS = 1 << 28
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Hasher:
    """Polynomial hashes modulo 2**64 of all strings of one length, by prefix sums."""

    def __init__(self, seed: int = 11):
        base = np.uint64(0xD1342543DE82EF95)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.value = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        n = BLOCK + 2 * LENGTH
        self.power = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base))])
        self.back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, inverse))])

    def all(self, data: np.ndarray, length: int) -> np.ndarray:
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.value[data] * self.power[: len(data)])])
        return (sums[length:] - sums[:-length]) * self.back[: len(data) - length + 1]

    def prefixes(self, rows: np.ndarray) -> np.ndarray:
        """Hash of every prefix of each row."""
        out = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        np.cumsum(self.value[rows] * self.power[: rows.shape[1]], axis=1, out=out[:, 1:])
        return out


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: Hasher):
    """Per block of text: hash, place, first and last string start of each anchor.

    Every 100-byte string inside a text belongs to exactly one anchor."""
    ends = offsets[1:]
    for a in range(0, len(data) - LENGTH + 1, BLOCK):
        b = min(a + BLOCK, len(data) - LENGTH + 1)
        hashes = hasher.all(data[a : b + LENGTH - 1], ANCHOR)
        # The hash's high bits order the places; the place in the low bits settles ties.
        low = ((hashes * _MIX) & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span * 2 <= BEFORE + 1:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        rest = BEFORE + 1 - span
        low = np.minimum(low[: len(low) - rest], low[rest:])[: b - a]
        place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        texts = np.arange(np.searchsorted(ends, a, "right"), np.searchsorted(ends, b - 1, "right") + 1)
        stops = np.minimum(ends[texts], b) - a
        text = np.repeat(texts, np.diff(stops, prepend=0))
        valid = np.zeros(b - a, bool)
        for start, stop in zip(np.append(0, stops), ends[texts] - a - LENGTH + 1, strict=False):
            valid[start : max(start, stop)] = True
        changed = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
        changed[stops[:-1][(stops[:-1] > 0)] - 1] = True
        change = np.flatnonzero(changed) + 1
        first = np.append(0, change)
        last = np.append(change, b - a) - 1
        use = valid[first]
        first, last = first[use], last[use]
        yield text[first], hashes[place[first]].view(np.int64), place[first] + a, first + a, last + a


def _common(prefix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows ``a`` and ``b``, by binary search."""
    size = prefix.shape[1] - 1
    length, step = np.zeros(len(a), np.int64), 1 << (size.bit_length() - 1)
    while step:
        longer = np.minimum(length + step, size)
        length = np.where(prefix[a, longer] == prefix[b, longer], longer, length)
        step >>= 1
    return length


def suffix_sort(group: np.ndarray, rows: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``rows`` within each run of equal ``group``, and how many bytes each row
    shares with the one before it (0 for a group's first).

    A bottom-up mergesort: every row finds its rank in the neighbouring sorted run by binary
    search, all rows at once."""
    prefix, n = hasher.prefixes(rows), len(rows)
    padded = np.concatenate([rows, np.zeros((n, 1), np.uint8)], 1)
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(begin, n))
    start, total = np.repeat(begin, size), np.repeat(size, size)
    order, run = np.arange(n), 1
    while run < size.max(initial=1):
        at = np.flatnonzero(total > run)
        local = at - start[at]
        mine, right = local // run * run, (local // run) % 2 == 1
        other = np.where(right, mine - run, mine + run)
        low, high = start[at] + np.minimum(other, total[at]), start[at] + np.minimum(other + run, total[at])
        first = low.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            mid = (low[open_] + high[open_]) // 2
            a, b = order[at[open_]], order[mid]
            same = _common(prefix, a, b)
            x, y = padded[a, same], padded[b, same]
            after = (y < x) | ((y == x) & right[open_])
            low[open_] = np.where(after, mid + 1, low[open_])
            high[open_] = np.where(after, high[open_], mid)
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[start[at] + np.minimum(mine, np.where(right, other, mine)) + (local - mine) + (low - first)] = order[at]
        order, run = merged, run * 2
    # Verification: shared bytes of neighbours are counted on the text, not on hashes.
    differ = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return order, np.append(0, np.where(group[order[1:]] == group[order[:-1]], shared, 0)) if n else np.zeros(0, int)


def repeated(group: np.ndarray, where: np.ndarray, right: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray, hasher: Hasher) -> np.ndarray:
    """For each row and each distance from a string's start to its anchor: does the string
    also start earlier?  Rows are in corpus order within their group; ``where`` is their
    rank in it, equal for equal places.  ``low`` to ``high`` are the distances to answer."""
    n = len(group)
    after, after_shared = suffix_sort(group, right, hasher)
    before, before_shared = suffix_sort(group, left, hasher)
    first_in_group = np.append(True, group[1:] != group[:-1])
    out = np.zeros((n, BEFORE + 1), bool)
    for distance in range(BEFORE + 1):
        rows = np.flatnonzero((low <= distance) & (distance <= high))
        if len(rows) < 2:
            continue
        a, b = np.empty(n, np.int64), np.empty(n, np.int64)
        a[after] = np.cumsum((after_shared < LENGTH - distance) | first_in_group)
        b[before] = np.cumsum((before_shared < distance) | first_in_group)
        _, first, which = np.unique((a * (n + 1) + b)[rows], return_index=True, return_inverse=True)
        out[rows, distance] = where[rows[first]][which] < where[rows]
    return out


def _surroundings(batch: list[np.ndarray], text: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from the anchor on and, reversed, before it; zeros where none are needed."""
    before = batch[0]
    size = np.fromiter(map(len, text), np.int64, len(text))
    flat = np.append(np.frombuffer(b"".join(text), np.uint8), np.uint8(0))
    begin = np.cumsum(size) - size
    right = begin[:, None] + before[:, None] + np.arange(LENGTH)
    right = flat[np.where(right < (begin + size)[:, None], right, len(flat) - 1)]
    left = before[:, None] - 1 - np.arange(BEFORE)
    left = flat[np.where(left >= 0, begin[:, None] + left, len(flat) - 1)]
    return right, left


_ROW = "hash long, doc long, text_key long, place long, before long, strings long, around binary"


def _repeat_table(hashes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the hashes that occur more than once, in a table of bounded size, and the
    frequent ones in order."""
    twice = saved(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-anchors")
    kinds, total = twice.agg(F.count("hash"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = twice.where(F.col("n") > max(SORT_ROWS, total // MAX_FREQUENT)).select("hash").collect()
    bits = min(MAX_BITS, max(1 << 20, 1 << (16 * kinds).bit_length()))

    def pack(batches):
        blocks = {}
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            for block in np.unique(bit >> 15):
                blocks.setdefault(int(block), np.zeros(1 << 15, bool))[bit[bit >> 15 == block] & 0x7FFF] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array([np.packbits(x).tobytes() for x in blocks.values()], pa.binary())], ["block", "bits"])

    bit = F.pmod("hash", F.lit(bits)).alias("bit")
    table = np.zeros(bits // 8, np.uint8)
    for r in twice.select(bit).repartition(F.shiftright("bit", 15)).mapInArrow(pack, "block long, bits binary").toLocalIterator():
        table[r["block"] << 12 : (r["block"] + 1) << 12] = np.frombuffer(r["bits"], np.uint8)
    return table, np.sort(np.array([r["hash"] for r in frequent], np.int64))


def _later_copies(columns: list[np.ndarray], around: pa.Array) -> np.ndarray:
    """Rows whose surroundings also lie at an earlier place among the given ones."""
    _, doc, _, place, before, _ = columns
    text = np.asarray(around.dictionary_encode().indices)
    order = np.lexsort((place, doc, before, text))
    change = (np.diff(text[order]) != 0) | (np.diff(before[order]) != 0)
    begin = np.flatnonzero(np.append(True, change))
    first = order[np.repeat(begin, np.diff(np.append(begin, len(order))))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[first] != doc[order]) | (place[first] != place[order])
    return later


def _apart(columns: list[np.ndarray], around: pa.Array, hasher: Hasher) -> tuple[list[np.ndarray], pa.Array]:
    """One row for each string, which is its own anchor."""
    _, doc, key, place, before, strings = columns
    data, offsets = column_bytes(around)
    row = np.repeat(np.arange(len(doc)), strings)
    at = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    text = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[row] + at]
    hashes = (hasher.value[text] * hasher.power[:LENGTH]).sum(1, dtype=np.uint64).view(np.int64)
    none = np.zeros(len(row), np.int64)
    return [hashes, doc[row], key[row], (place - before)[row] + at, none, none + 1], _binary(text.ravel(), np.arange(len(row) + 1) * LENGTH)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _thinned(columns: list[np.ndarray], around: pa.Array, frequent: np.ndarray, hasher: Hasher):
    """The given rows without later copies, whose bytes become rows without surroundings:
    ``place`` is where they begin and ``strings`` how many they are."""
    gone = []

    def first_copies(columns, around):
        later = _later_copies(columns, around)
        _, doc, key, place, before, strings = (x[later] for x in columns)
        gone.append([doc, key, place - before, place - before + strings - 1 + LENGTH])
        return [x[~later] for x in columns], around.filter(pa.array(~later))

    columns, around = first_copies(columns, around)
    often = np.isin(columns[0], frequent)
    yield [x[~often] for x in columns], around.filter(pa.array(~often))
    columns, around = [x[often] for x in columns], around.filter(pa.array(often))
    for a in range(0, len(around), APART_ROWS):
        yield first_copies(*_apart([x[a : a + APART_ROWS] for x in columns], around[a : a + APART_ROWS], hasher))
    doc, key, begin, end = (np.concatenate(x) for x in zip(*gone, strict=True))
    order = np.lexsort((end, begin, key, doc))
    doc, key, begin, end = (x[order] for x in (doc, key, begin, end))
    # Neighbours that touch become one span.
    apart = (np.diff(doc) != 0) | (np.diff(key) != 0) | (begin[1:] > end[:-1])
    cut = np.flatnonzero(np.append(True, apart)[: len(doc)])
    if len(cut):
        doc, key, begin, end = doc[cut], key[cut], begin[cut], np.maximum.reduceat(end, cut)
        yield [key + begin, doc, key, begin, np.zeros(len(cut), np.int64), end - begin], _binary(np.zeros(0, np.uint8), np.zeros(len(cut) + 1, np.int64))


def _order(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def repeats(docs: DataFrame) -> DataFrame:
    """``doc, text_key, spans`` of each text in ``docs`` with repeated passages.

    ``doc`` is the id (the smallest number for a null), ``spans`` are the begins and ends of
    the bytes to remove, merged and in order."""
    spark = docs.sparkSession
    ship(spark)

    def find(batches):
        hasher = Hasher()
        for batch in batches:
            for _, hashes, *_ in anchors(*column_bytes(batch.column("text")), hasher):
                values, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n, pa.int64())], ["hash", "n"])

    known = spark.sparkContext.broadcast(_repeat_table(docs.select("text").mapInArrow(find, "hash long, n long")))

    def gather(batches, hasher):
        bits = known.value[0]
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            doc, key = batch.column("doc").to_numpy(), batch.column("text_key").to_numpy()
            for text, hashes, place, first, last in anchors(data, offsets, hasher):
                bit = hashes % (len(bits) * 8)
                use = np.flatnonzero(bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                text, hashes, place, first, last = (x[use] for x in (text, hashes, place, first, last))
                size = last - first + LENGTH
                ends = np.append(0, np.cumsum(size))
                flat = data[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
                yield [hashes, doc[text], key[text], place - offsets[text], place - first, last - first + 1], _binary(flat, ends)

    def surround(batches):
        hasher, pool, n, size = Hasher(), [], 0, 0

        def thinned():
            columns = [np.concatenate(x) for x in zip(*(x for x, _ in pool), strict=True)]
            for rows, around in _thinned(columns, pa.concat_arrays([x for _, x in pool]), known.value[1], hasher):
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows), around], [x.split()[0] for x in _ROW.split(", ")])

        for rows in gather(batches, hasher):
            pool.append(rows)
            n, size = n + len(rows[1]), size + rows[1].nbytes
            if n >= POOL_ROWS or size >= POOL_BYTES:
                yield from thinned()
                pool, n, size = [], 0, 0
        if n:
            yield from thinned()

    around = docs.select(_order("doc_id").alias("doc"), text_key("text").alias("text_key"), "text").mapInArrow(surround, _ROW)

    def resolve(batches):
        hasher, kept = Hasher(), None
        for batch in batches:
            copied = pc.equal(pc.binary_length(batch.column("around")), 0)
            doc, key, begin, size = (batch.filter(copied).column(x).to_numpy() for x in ("doc", "text_key", "place", "strings"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, key, begin, begin + size)], ["doc", "text_key", "begin", "end"])
            batch = batch.filter(pc.invert(copied))
            for a in range(0, batch.num_rows, SORT_ROWS):
                part = batch.slice(a, SORT_ROWS)
                columns = [part.column(i).to_numpy() for i in range(6)]
                right, left = _surroundings([columns[4]], part.column(6).to_pylist())
                rows = [*columns, right, left, np.zeros(len(right), bool)]
                # Strings of the group that the last part ended in, each at its first place.
                rows = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows, strict=True)]
                hashes, doc, key, place, before, strings, right, left, old = rows
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
                found = repeated(hashes, np.cumsum(new), right, left, before - strings + 1, before, hasher)
                has_first = found.sum(1) < strings
                keep = np.flatnonzero((hashes == hashes[-1]) & has_first)
                kept = [x[keep] for x in rows[:-1]] + [np.ones(len(keep), bool)]
                found[old] = False
                # Neighbouring distances become one span.
                edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                row, near = np.nonzero(edge == 1)
                _, far = np.nonzero(edge == -1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], key[row], place[row] - far + 1, place[row] - near + LENGTH)], ["doc", "text_key", "begin", "end"])

    dealt = around.repartition("hash").sortWithinPartitions("hash", "doc", "place")
    spans = dealt.mapInArrow(resolve, "doc long, text_key long, begin long, end long")
    spans = spans.groupBy("doc", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def merge(batches):
        for batch in batches:
            out = []
            for spans in batch.column("spans").to_pylist():
                whole = []
                for begin, end in sorted((s["begin"], s["end"]) for s in spans):
                    if whole and begin <= whole[-1]["end"]:
                        whole[-1]["end"] = max(end, whole[-1]["end"])
                    else:
                        whole.append({"begin": begin, "end": end})
                out.append(whole)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, batch.column("spans").type)], batch.schema.names)

    return spans.mapInArrow(merge, spans.schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with binary ``kept_bytes`` (the text without repeated passages) and
    ``removed_spans``, the places of removed bytes.

    Earlier means a smaller doc_id, or the same one and an earlier start; a null id comes
    first.  Null and short texts stay as they are.  A text that equals an earlier one goes
    whole without a search.  Columns already named so are replaced."""
    ship(docs.sparkSession)
    docs = docs.drop("kept_bytes", "removed_spans")
    names = docs.columns
    again = F.xxhash64(F.lit("again"), F.coalesce("text", F.lit("")))
    if isinstance(docs.schema["doc_id"].dataType, NumericType):
        placed = docs.withColumn("_doc", _order("doc_id"))
    else:
        # Other ids are numbered in their order; numbers grow from one sorted part to the next.
        order = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy("doc_id")
        order = saved(order.select("doc_id", F.monotonically_increasing_id().alias("_doc")), "ordered-ids")
        placed = docs.join(order, "doc_id", "left").withColumn("_doc", _order("_doc"))
    marked = placed.select("*", text_key("text").alias("_key"), again.alias("_again"))
    copies = marked.where(F.octet_length("text") >= LENGTH).groupBy("_key", "_again").agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"))
    copies = small_side(saved(copies.where("_first < _last").drop("_last"), "copied-texts"))
    marked = marked.join(copies, ["_key", "_again"], "left").withColumn("_copy", F.coalesce(F.col("_doc") > F.col("_first"), F.lit(False)))
    searched = marked.where(~F.col("_copy") & (F.octet_length("text") >= LENGTH)).select(F.col("_doc").alias("doc_id"), "text")
    spans = saved(repeats(searched).select(F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), "spans"), "repeated-spans")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.octet_length("text").cast("long").alias("end")))
    joined = marked.join(small_side(spans, 200_000), ["_doc", "_key"], "left")
    none = F.array().cast("array<struct<begin:long,end:long>>")
    joined = joined.select(*names, F.when(F.col("_copy"), whole).otherwise(F.coalesce("spans", none)).alias("removed_spans"))

    def cut(batches):
        for batch in batch_slices(batches, "text", CUT_BYTES):
            out = []
            for text, spans in zip(batch.column("text"), batch.column("removed_spans"), strict=True):
                data, at, parts = (text.as_py() or "").encode(), 0, []
                for span in spans.as_py():
                    parts.append(data[at : span["begin"]])
                    at = span["end"]
                out.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "kept_bytes"])

    return joined.mapInArrow(cut, joined.withColumn("kept_bytes", F.lit(b"")).schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what is left of every document."""
    found = remove_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
