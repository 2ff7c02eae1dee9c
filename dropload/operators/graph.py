"""Iterative graph walks as Spark joins, with lineage cut every round.

Both walks run join rounds until nothing is left to follow.  Each round is
checkpointed to the cluster's checkpoint folder, so a lost executor recomputes
one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropload.session import checkpoint_root


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow parent links to the root by pointer jumping.

    ``nodes`` has ``id`` and ``parent``.  A node stops the walk when its parent
    is null, itself, or not an id.  Output: id, root, depth (links followed)
    and in_loop (true when the walk never stops; root and depth are then null).
    Each round doubles how far every pointer reaches, so chains of length L
    resolve in about log2(L) rounds; a round that resolves nothing proves the
    remaining nodes sit on or lead into loops.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    n = nodes.join(ids, "parent", "left")
    stops = F.col("parent").isNull() | (F.col("parent") == F.col("id")) | F.col("_known").isNull()
    state = n.select(
        "id",
        F.when(stops, F.lit(None)).otherwise(F.col("parent")).alias("ptr"),
        F.when(stops, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(stops, F.col("id")).alias("root"),
        stops.alias("done"),
    ).checkpoint()
    pending = state.filter(~F.col("done")).count()
    while pending:
        t = state.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"), F.col("done").alias("t_done"),
        )
        open_ = state.filter(~F.col("done")).join(t, "ptr", "left")
        stepped = open_.select(
            "id",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.coalesce(F.col("t_done"), F.lit(False)).alias("done"),
        )
        state = state.filter("done").unionByName(stepped).checkpoint()
        left = state.filter(~F.col("done")).count()
        if left == pending:
            break
        pending = left
    return state.select(
        "id", "root",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_loop"),
    )


def simple_path_totals(edges: DataFrame) -> DataFrame:
    """Every node reachable from each parent over simple paths, with summed path products.

    ``edges`` has parent, child and qty.  Output: top, component, level (fewest
    edges) and qty (sum over all simple paths of the product of qty along the
    path).  The frontier grows one edge per round; a path stops before it
    would revisit a node, the top included.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("parent", "child", "qty")
    frontier = e.filter(F.col("parent") != F.col("child")).select(
        F.col("parent").alias("top"), F.col("child").alias("node"),
        F.array("parent", "child").alias("path"), F.col("qty"), F.lit(1).alias("level"),
    ).checkpoint()
    found = [frontier.select("top", "node", "qty", "level")]
    while not frontier.isEmpty():
        frontier = _extend(frontier, e)
        frontier = frontier.checkpoint()
        found.append(frontier.select("top", "node", "qty", "level"))
    allp = found[0]
    for f in found[1:]:
        allp = allp.unionByName(f)
    return allp.groupBy("top", F.col("node").alias("component")).agg(
        F.min("level").cast("int").alias("level"), F.sum("qty").alias("qty")
    )


def _extend(frontier: DataFrame, e: DataFrame) -> DataFrame:
    step = e.select(F.col("parent").alias("node"), "child", F.col("qty").alias("edge_qty"))
    nxt = frontier.join(step, "node").filter(~F.array_contains(F.col("path"), F.col("child")))
    return nxt.select(
        "top", F.col("child").alias("node"), F.array_append("path", F.col("child")).alias("path"),
        (F.col("qty") * F.col("edge_qty")).alias("qty"), (F.col("level") + 1).alias("level"),
    )
