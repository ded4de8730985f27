"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed under one leaf.  A query
walks the tree best-bin-first: a priority queue always opens the node whose centre is most
similar.  How many leaves a query visits, unless they hold too few vectors, is calibrated: probe queries are answered by brute
force, and visits widen until the wanted share of their true neighbours is covered.  Leaves
are searched in parallel, large ones in parts, with exact double-precision cosines.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.llm.common import saved, share, shared, ship
from skygrid.sources.tables import load

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 150
RECALL = 0.97
PROBES = 200
# Rows of a leaf that one task searches at a time.
PART_ROWS = 20_000
QUERY_BLOCK = 256
FOUND = "query_id long, rank int, vec_id long, score double"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Spherical k-means centres; fewer than ``k`` if some end up empty."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        sums = np.stack([x[own == i].sum(0) for i in range(len(centres)) if (own == i).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class Tree:
    """Centres and children of every node; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, leaf_sample: int = LEAF_SAMPLE, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [], []
        todo = [(self._add(np.zeros(sample.shape[1])), _unit(sample))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= leaf_sample:
                continue
            centres = _means(rows, BRANCHES, rng)
            own = (rows @ centres.T).argmax(1)
            if np.bincount(own).max() == len(rows):
                continue
            for i, centre in enumerate(centres):
                child = self._add(centre)
                self.children[node].append(child)
                todo.append((child, rows[own == i]))
        self.centres = np.stack(self.centres)

    def _add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append([])
        return len(self.centres) - 1

    def file(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        leaf = np.zeros(len(unit), np.int64)
        todo = [0]
        while todo:
            node = todo.pop()
            rows = np.flatnonzero(leaf == node)
            if self.children[node] and len(rows):
                kids = np.array(self.children[node])
                leaf[rows] = kids[(unit[rows] @ self.centres[kids].T).argmax(1)]
                todo.extend(self.children[node])
        return leaf

    def visit(self, unit: np.ndarray, leaves: int, ids: dict[int, int], least: int = 0) -> list[int]:
        """The first ``leaves`` leaves of a best-bin-first walk, and more until they hold
        ``least`` ids.  Only leaves in ``ids``, which has their numbers of ids, count."""
        near, found, queue = self.centres @ unit, [], [(0.0, 0)]
        while queue and (len(found) < leaves or least > 0):
            _, node = heapq.heappop(queue)
            if node in ids:
                found.append(node)
                least -= ids[node]
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))
        return found


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest cosine for each query; equal ones by smaller id.

    Rows with a query's own id are skipped.  Of identical vectors only the first ``k + 1``
    ids can be among the answers, so the others are left out."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    flat = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1] * 8))).ravel()
    _, same = np.unique(flat, return_inverse=True)
    by = np.lexsort((ids, same))
    fresh = np.append(True, (same[by][1:] != same[by][:-1]) | (ids[by][1:] != ids[by][:-1]))
    by = by[fresh]
    begins = np.flatnonzero(np.append(True, same[by][1:] != same[by][:-1]))
    copy = np.arange(len(by)) - np.repeat(begins, np.diff(np.append(begins, len(by))))
    by = by[copy <= k]
    rows, ids = rows[by], ids[by]
    unit, out = _unit(rows), []
    for a in range(0, len(queries), QUERY_BLOCK):
        block, own = queries[a : a + QUERY_BLOCK], query_ids[a : a + QUERY_BLOCK]
        close = _unit(block) @ unit.T
        close[own[:, None] == ids[None]] = -np.inf
        cut = np.partition(close, -k, 1)[:, -k] if len(ids) > k else np.full(len(block), -2.0)
        q, r = np.nonzero(close >= np.maximum(cut, -2.0)[:, None] - 1e-9)
        dots, lengths = np.einsum("ij,ij->i", block[q], rows[r]), np.einsum("ij,ij->i", rows, rows)
        cosine = dots / (np.sqrt(np.einsum("ij,ij->i", block, block))[q] * np.sqrt(lengths)[r])
        out.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[r], "score": cosine}))
    found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _stack(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries``, by largest cosine.

    Both have ``vec_id`` and ``embedding``.  Null ids and vectors that are null, zero or
    hold null or non-finite components take no part; repeated rows count once, and a
    repeated query id is asked with its smallest vector.  Vectors are compared with those of
    their own length, by one search for each length.  Returns ``query_id, rank, vec_id, score``; about ``recall`` of the
    true neighbours are found."""
    spark = vectors.sparkSession
    ship(spark)

    def usable(df: DataFrame) -> DataFrame:
        e = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding")).where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))

    vectors = usable(vectors)
    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = spark.createDataFrame([], FOUND)
    for r in vectors.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect():
        size = F.size("embedding") == r["n"]
        found = found.union(_search_one_length(vectors.where(size), r["count"], queries.where(size), k, recall))
    return found


def _search_one_length(vectors: DataFrame, total: int, queries: DataFrame, k: int, recall: float) -> DataFrame:
    """``search`` among ``total`` usable vectors of equal length."""
    spark = vectors.sparkSession
    draw = F.pmod(F.xxhash64(F.lit("tree"), F.col("vec_id")), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(draw < SAMPLE_ROWS / total).orderBy("vec_id").toPandas() if total > SAMPLE_ROWS else vectors.orderBy("vec_id").toPandas()
    tree = Tree(_stack(sample["embedding"]))
    sent = share(spark, tree)

    def file(batches):
        tree = shared(sent)
        for df in batches:
            if len(df):
                yield df.assign(leaf=tree.file(_unit(_stack(df["embedding"]))))

    filed = saved(vectors.mapInPandas(file, "vec_id long, embedding array<double>, leaf long"), "vector-leaves")

    # Large leaves are searched in parts; a query goes to every part of the leaves it visits.
    parts = {r["leaf"]: -(-r["count"] // PART_ROWS) for r in filed.groupBy("leaf").count().collect()}
    # An id with vectors in several leaves counts in one of them.
    ids = dict.fromkeys(parts, 0) | {r["leaf"]: r["count"] for r in filed.groupBy("vec_id").agg(F.min("leaf").alias("leaf")).groupBy("leaf").count().collect()}

    # Calibration: true neighbours of probe queries, and how late the walk reaches their leaves.
    probes = queries.orderBy(F.xxhash64(F.lit("probe"), "vec_id"), "vec_id").limit(PROBES).toPandas()
    if probes.empty:
        return spark.createDataFrame([], FOUND)
    probe_rows, probe_ids = _stack(probes["embedding"]), probes["vec_id"].to_numpy()

    def brute(batches):
        for df in batches:
            if len(df):
                near = nearest(probe_rows, probe_ids, _stack(df["embedding"]), df["vec_id"].to_numpy(), k)
                yield near.merge(df[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = filed.mapInPandas(brute, "query_id long, vec_id long, score double, leaf long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()
    walks = {q: {leaf: i for i, leaf in enumerate(tree.visit(v, len(tree.centres), ids))} for q, v in zip(probe_ids, _unit(probe_rows), strict=True)}
    late = np.sort([walks[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"], strict=True)])
    visits = int(late[min(len(late) - 1, int(np.ceil(recall * len(late))))]) + 1 if len(late) else 1

    def walk(batches):
        tree = shared(sent)
        for df in batches:
            if len(df):
                places = [[(leaf, p) for leaf in tree.visit(v, visits, ids, k + 1) for p in range(parts[leaf])] for v in _unit(_stack(df["embedding"]))]
                rows = df.loc[df.index.repeat([len(x) for x in places])]
                flat = np.array([x for p in places for x in p], np.int64).reshape(-1, 2)
                yield rows.assign(leaf=flat[:, 0], part=flat[:, 1])

    asked = queries.mapInPandas(walk, "vec_id long, embedding array<double>, leaf long, part long")
    count = F.create_map(*[F.lit(x) for leaf, n in parts.items() if n > 1 for x in (leaf, n)]) if max(parts.values()) > 1 else None
    part = F.pmod(F.xxhash64("vec_id"), F.coalesce(count[F.col("leaf")], F.lit(1))) if count is not None else F.lit(0)

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(_stack(asking["embedding"]), asking["vec_id"].to_numpy(), _stack(rows["embedding"]), rows["vec_id"].to_numpy(), k)

    found = filed.withColumn("part", part.cast("long")).groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInPandas(compare, "query_id long, vec_id long, score double")
    return _ranked(found, k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id."""
    vectors = load(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
