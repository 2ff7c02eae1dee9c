"""Approximate nearest neighbours from a few stable projections and kd-trees.

Every vector is projected onto a few random Gaussian directions.  A projected
squared distance is the true one times a chi-square variable, so once the next
projected neighbour lies far enough out, it is unlikely that any closer vector
is still unseen.  Vectors are dealt to cells of a coarse kd-tree over the
projections; in each cell a finer one hands out projected neighbours in growing
distance, and their true distances are computed until the chi-square test holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dropload.llm.tables import bounded_sample, read_table, saved

DIRECTIONS = 8
#: Vectors that a cell should hold, vectors in a leaf of its tree, and leaves looked through between two tests.
CELL_ROWS, LEAF_ROWS, LEAVES_AT_ONCE = 8192, 64, 8
#: Vectors that the coarse tree is fitted on at most; every vector is indexed.
SAMPLE_ROWS = 50_000
#: Belief at which no closer vector is expected any more.
CONFIDENCE = 0.98


def chi_square_cdf(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square with ``DIRECTIONS`` degrees of freedom, an even number."""
    half = np.minimum(x / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, DIRECTIONS // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


@dataclass
class KdTree:
    """Boxes of points, each cut at the median of its widest side."""

    low: np.ndarray
    high: np.ndarray
    rows: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, leaf_rows: int) -> KdTree:
        rows, open_ = [], [np.arange(len(points))]
        while open_:
            own = open_.pop()
            if len(own) <= leaf_rows:
                rows.append(own)
                continue
            side = int(np.ptp(points[own], axis=0).argmax())
            own = own[np.argpartition(points[own, side], len(own) // 2)]
            open_ += [own[len(own) // 2:], own[:len(own) // 2]]
        return cls(np.array([points[r].min(axis=0) for r in rows]), np.array([points[r].max(axis=0) for r in rows]), rows)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each box."""
        return box_distances(self.low, self.high, point)


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


def _closest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _search_cell(ids: np.ndarray, vectors: np.ndarray, tree: KdTree, query: np.ndarray, point: np.ndarray,
                 reach: float, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a cell; ``reach`` is the squared distance of a vector whose inner product is 0, ``floor`` a score already found."""
    away = tree.distances(point)
    order = np.argsort(away)
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), LEAVES_AT_ONCE):
        worst = max(floor, scores[-1] if len(scores) == k else -np.inf)
        true = max(reach - 2 * worst, 1e-12)
        if np.isfinite(true) and chi_square_cdf(away[order[at]] / true) >= CONFIDENCE:
            break
        rows = np.concatenate([tree.rows[i] for i in order[at:at + LEAVES_AT_ONCE]])
        found, scores = _closest(np.concatenate([found, ids[rows]]), np.concatenate([scores, vectors[rows] @ query]), k)
    return found, scores


def _search(work: DataFrame, k: int) -> DataFrame:
    """Search each cell's vectors for the queries sent to it.

    ``work`` has cell, asks, id, vector, point, reach and floor.  A cell's
    vectors come first and are held together; its queries pass by in batches.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, parts, index = None, [], None
        for frame in frames:
            for (c, asks), rows in frame.groupby(["cell", "asks"], sort=True):
                if c != cell:
                    cell, parts, index = c, [], None
                if not asks:
                    parts.append(rows[["id", "vector", "point"]])
                    continue
                if index is None and parts:
                    own = pd.concat(parts)
                    index = (own["id"].to_numpy(), np.stack(own["vector"]).astype(np.float64),
                             KdTree.build(np.stack(own["point"]), LEAF_ROWS))
                if index is None:
                    continue
                out = []
                for q in rows.itertuples():
                    found, scores = _search_cell(*index, np.asarray(q.vector, np.float64), np.asarray(q.point), q.reach, q.floor, k)
                    out.append(pd.DataFrame({"query": q.id, "id": found, "score": scores}))
                yield pd.concat(out)

    cells = work.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return work.repartition(int(cells), "cell").sortWithinPartitions("cell", "asks").mapInPandas(
        search, "query long, id long, score double")


def usable(vector: str):
    """Whether a vector has only finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
            cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product, but for the query's own row.

    Returns query_id, rank (from 1), the key and score (in double precision);
    ties go to the smaller key.  A query with fewer candidates gets them all.
    Rows whose vector is null, zero, of another length than most, or holds a
    null or non-finite number take no part, nor do rows with a null key.  Equal
    vectors are searched once, whatever their number.  Other columns are ignored.
    """
    good = vectors.filter(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    asked = queries.filter(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = good.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if length is None:
        return empty
    good, asked = (x.filter(F.size("vector") == length["n"]) for x in (good, asked))
    # k + 1 copies of a vector are as good as all: a query passes over one at most, itself
    copies = good.withColumn("n", F.row_number().over(W.partitionBy("vector").orderBy("id"))).filter(F.col("n") <= k + 1)
    distinct = copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    longest = good.agg(F.max(norm)).first()[0]
    directions = np.random.default_rng(5).normal(size=(length["n"] + 1, DIRECTIONS))

    @F.pandas_udf("array<double>")
    def project(series: pd.Series, is_query: pd.Series) -> pd.Series:
        # one more coordinate makes all vectors equally long, so the largest inner product is the smallest distance
        x = np.stack(series).astype(np.float64)
        rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0)) * ~is_query.to_numpy(bool)
        return pd.Series(list(np.column_stack([x, rest]) @ directions))

    points = saved(distinct.withColumn("point", project("vector", F.lit(False))))
    asking = saved(asked.groupBy("vector").agg(F.min("id").alias("id")).select(
        "id", "vector", project("vector", F.lit(True)).alias("point"), (norm * norm + F.lit(longest**2)).alias("reach")))

    sample = np.stack(bounded_sample(points, SAMPLE_ROWS, seed=9).select("point").toPandas()["point"])
    coarse = KdTree.build(sample, max(1, len(sample) * cell_rows // points.count()))

    @F.pandas_udf("int")
    def home(series: pd.Series) -> pd.Series:
        return pd.Series([int(coarse.distances(np.asarray(p)).argmin()) for p in series])

    data = saved(points.select(home("point").alias("cell"), "id", "vector", "point"))
    sides = data.groupBy("cell").agg(*[f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("a", F.min), ("b", F.max)) for i in range(DIRECTIONS)])
    boxes = sides.toPandas().sort_values("cell")  # one row a cell
    cells = boxes["cell"].to_numpy()
    low, high = (boxes[[f"{n}{i}" for i in range(DIRECTIONS)]].to_numpy() for n in "ab")

    @F.pandas_udf("int")
    def nearest_cell(series: pd.Series) -> pd.Series:
        return pd.Series([int(cells[box_distances(low, high, np.asarray(p)).argmin()]) for p in series])

    @F.pandas_udf("array<int>")
    def other_cells(series: pd.Series, first: pd.Series, reach: pd.Series, floor: pd.Series) -> pd.Series:
        out = []
        for p, own, r, f in zip(series, first, reach, floor):
            far = chi_square_cdf(box_distances(low, high, np.asarray(p)) / max(r - 2 * f, 1e-12)) if np.isfinite(f) else np.zeros(len(cells))
            out.append(cells[(far < CONFIDENCE) & (cells != own)])
        return pd.Series(out)

    stored = data.select("cell", F.lit(0).alias("asks"), "id", "vector", "point", F.lit(0.0).alias("reach"), F.lit(0.0).alias("floor"))
    none = F.lit(float("-inf"))
    first = asking.withColumn("cell", nearest_cell("point"))
    near = saved(_search(stored.unionByName(first.select("cell", F.lit(1).alias("asks"), "id", "vector", "point", "reach", none.alias("floor"))), k + 1))
    floor = near.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(none).alias("floor"))
    wider = first.join(floor, first["id"] == floor["query"], "left").withColumn("floor", F.coalesce("floor", none))
    wider = wider.withColumn("cell", F.explode(other_cells("point", "cell", "reach", "floor")))
    far = _search(stored.unionByName(wider.select("cell", F.lit(1).alias("asks"), "id", "vector", "point", "reach", "floor")), k + 1)

    best = W.partitionBy("query").orderBy(F.desc("score"), "id")
    found = near.unionByName(far).withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    each = found.join(distinct.select("id", F.explode("ids").alias("vec")), "id").select("query", "vec", "score")
    same = asking.select(F.col("id").alias("query"), "vector")
    pairs = asked.join(same, "vector").select(F.col("id").alias("query_id"), "query").join(each, "query").filter("query_id != vec")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec").alias(key), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)
