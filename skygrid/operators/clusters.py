"""Connected clusters of neighbouring sky cells, and connected nodes of any graph.

In every round each node moves to the neighbour of lowest rank, and on to that one's choice;
nodes that meet become one, and links between them disappear.  Ranks are hashes that change
with the round, so long chains shrink by a constant share and not link by link.  Each round is
saved to the shared checkpoint folder, so the lineage stays short and a lost executor only
repeats the current round.  Checkpoints would not do: they keep Spark's size estimates, which
multiply in joins.  Their digits triple with every round, until they fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygrid.operators.spectra import CELL
from skygrid.plans.workspace import saved

# Cells are neighbours if their RA differs by at most one cell, or by at least this much
# (whole-degree cells at RA 359 and 0 are one step apart).
RA_WRAP = 359


def neighbour_edges(cells: DataFrame) -> DataFrame:
    """Directed edges (src -> dst) between distinct neighbouring cells of ``cells``."""
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    src = cells.select(F.col("ra_ix").alias("src_ra"), F.col("dec_ix").alias("src_dec"))
    dst = cells.select(F.col("ra_ix").alias("dst_ra"), F.col("dec_ix").alias("dst_dec"))
    rows = src.withColumn("dst_dec", F.explode(F.transform(steps, lambda d: F.col("src_dec") + d)))
    close = rows.withColumn("dst_ra", F.explode(F.transform(steps, lambda d: F.col("src_ra") + d))).join(dst, ["dst_ra", "dst_dec"])
    around = rows.join(dst, (rows["dst_dec"] == dst["dst_dec"]) & (F.abs(F.col("src_ra") - F.col("dst_ra")) >= RA_WRAP))
    edges = close.select("src_ra", "src_dec", "dst_ra", "dst_dec").union(around.select("src_ra", "src_dec", "dst_ra", dst["dst_dec"]))
    return edges.where((F.col("src_ra") != F.col("dst_ra")) | (F.col("src_dec") != F.col("dst_dec"))).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges`` (src, dst): connected nodes have one root.

    One direction of a link is enough.  Pass a saved table: it is read several times."""
    moves = []
    while not edges.isEmpty():
        turn = len(moves) + 1

        def ranked(end: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), end).alias("rank"), F.col(end).alias("node"))

        both = edges.select("src", "dst").union(edges.select("dst", "src"))
        first = both.groupBy("src").agg(F.min(ranked("dst")).alias("near")).select("src", F.least("near", ranked("src"))["node"].alias("via"))
        first = saved(first, "choices")
        further = first.select(F.col("src").alias("via"), F.col("via").alias("to"))
        moved = saved(first.join(further, "via").select(F.col("src").alias("node"), F.col("to").alias("root")), "moves")
        moves.append(moved)
        ends = [moved.select(F.col("node").alias(end), F.col("root").alias(f"{end}_to")) for end in ("src", "dst")]
        edges = edges.join(ends[0], "src").join(ends[1], "dst").where("src_to != dst_to")
        edges = saved(edges.select(F.least("src_to", "dst_to").alias("src"), F.greatest("src_to", "dst_to").alias("dst")).distinct(), "links")
    if not moves:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    # Each round only moves the nodes that still had links, so the last moves are followed first.
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = saved(moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "roots")
    return roots


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node that each of ``nodes`` (node) reaches over
    ``edges`` (src, dst)."""
    roots = nodes.join(connected(saved(edges, "links")), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    return roots.join(roots.groupBy("root").agg(F.min("node").alias("label")), "root").select("node", "label")


def connected_labels(cells: DataFrame) -> DataFrame:
    """``(ra_ix, dec_ix, label)`` where ``label`` is the struct (dec_ix, ra_ix) of the
    cluster member first in ascending (dec_ix, ra_ix) order."""
    nodes = cells.select(*CELL).distinct()
    src, dst = (F.struct(F.col(f"{end}_dec").alias("d"), F.col(f"{end}_ra").alias("r")).alias(end) for end in ("src", "dst"))
    edges = neighbour_edges(nodes).select(src, dst)
    labels = smallest_reachable(nodes.select(F.struct(F.col("dec_ix").alias("d"), F.col("ra_ix").alias("r")).alias("node")), edges)
    return labels.select(F.col("node.r").alias("ra_ix"), F.col("node.d").alias("dec_ix"), "label")


def clusters(cells: DataFrame) -> DataFrame:
    """Per cell: its cluster's first member (cluster_ra, cluster_dec) and the cluster size."""
    labels = connected_labels(cells)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        *CELL, F.col("label.r").alias("cluster_ra"), F.col("label.d").alias("cluster_dec"), "cluster_size"
    )
