"""Exact top-k search by inner product with trees over queries and data.

Both sides are indexed by cover trees.  A node of level ``i`` is one of the
vectors and covers its rows within ``BASE ** i``; its children lie more than
``BASE ** (i - 1)`` apart and each covers its own rows within that distance.
For two nodes, centres and radii bound the best score that any of their pairs
can reach; if even the worst k-th score so far in the query node is higher,
the whole pair of nodes is left out.

The top level of both trees is shared by all tasks: up to 64 far-apart vectors
of a sample, each with the vectors nearest to it.  Pairs of those cells are pruned first,
with k-th scores over the sample, and the rest is searched in blocks of
bounded size, one pair of trees in each task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.ranking import top_k
from tastegraph.llm.stages import written

PIVOTS, SAMPLE = 64, 1024
DATA_BLOCK, QUERY_BLOCK = 8192, 4096
BASE = 1.3  # how much the covering distance shrinks from one level to the next
LEAF, PART = 48, 256


@dataclass
class Node:
    """Some rows of a matrix within ``radius`` of ``centre``; a node without children is searched directly."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros, which leaves inner products as they are."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def spread(points: np.ndarray, apart: float, most: int) -> tuple[list[int], np.ndarray, bool]:
    """Centres more than ``apart`` from each other, beginning with the first point, and each point's nearest one.

    The last value tells whether all points lie within ``apart`` of theirs;
    they may not where ``most`` centres are too few.
    """
    centres, owner = [0], np.zeros(len(points), int)
    nearest = np.linalg.norm(points - points[0], axis=1)
    while nearest.max() > apart and len(centres) < most:
        centres.append(int(nearest.argmax()))
        distance = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], len(centres) - 1
    return centres, owner, bool(nearest.max() <= apart)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The cover tree over ``rows`` of ``points``, with the first of them as its centre.

    Levels that would hold the centre alone are skipped.  Where the next level
    needs a centre for every few rows, they lie too evenly for bounds to part
    them; such rows, and equal ones, are searched directly in parts.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0] if len(rows) else np.zeros(points.shape[1])
    node = Node(rows, centre, float(np.linalg.norm(own - centre, axis=1).max(initial=0.0)), [])
    if len(rows) <= LEAF:
        return node
    if node.radius > 0:
        level = math.ceil(math.log(node.radius, BASE))
        centres, owner, covered = spread(own, min(BASE ** (level - 1), node.radius * 0.999), len(rows) * 4 // LEAF)
        if covered:
            for child, first in enumerate(centres):
                others = np.flatnonzero(owner == child)
                node.children.append(cover_tree(points, rows[np.concatenate([[first], others[others != first]])]))
            return node
    node.children = [Node(part, centre, node.radius, []) for part in np.array_split(rows, -(-len(rows) // PART))]
    return node


def _bound(a: Node, b: Node) -> float:
    """No pair of vectors from the two nodes scores higher; rounding is allowed for."""
    norm_a, norm_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    best = float(a.centre @ b.centre) + norm_a * b.radius + norm_b * a.radius + a.radius * b.radius
    return best + 1e-9 * (norm_a + a.radius) * (norm_b + b.radius) + 1e-6


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
    """The ``k`` best rows of ``data`` for each query, as arrays of scores and ids; unused places score ``-inf``.

    Results below a query's floor may be missing.  A row with the query's
    own id is not a result; ties go to the smaller id.
    """
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo("int64").max)
    pending = [(cover_tree(queries), cover_tree(data), np.inf)]
    while pending:
        some, others, reach = pending.pop()
        worst = np.maximum(scores[some.rows, -1], floors[some.rows])
        if reach < worst.min(initial=np.inf):
            continue
        if not some.children and not others.children:
            found = queries[some.rows] @ data[others.rows].T
            found[query_ids[some.rows][:, None] == data_ids[others.rows][None, :]] = -np.inf
            live = (found >= worst[:, None]).any(axis=1)
            rows = some.rows[live]
            together = np.hstack([scores[rows], found[live]])
            names = np.hstack([ids[rows], np.broadcast_to(data_ids[others.rows], (len(rows), len(others.rows)))])
            first = np.lexsort((names, -together), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(together, first, 1), np.take_along_axis(names, first, 1)
        elif others.children and (not some.children or others.radius >= some.radius):
            pairs = [(some, child, _bound(some, child)) for child in others.children]
            pending += sorted(pairs, key=lambda pair: pair[2])
        else:
            pending += [(child, others, _bound(child, others)) for child in some.children]
    return scores, ids


def top_k_search(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, by exact search.

    ``vectors`` has ``vec_id, vector`` (array of double) and ``is_query``;
    queries are searched among all rows but their own.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; ties go to the smaller id, and fewer
    rows come back where there are fewer.  Vectors that are null or hold
    null or non-finite components take no part, and neither do rows without
    an id; of rows that repeat an id one is used.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    )
    rows = written(rows, "vector-rows")
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    picked = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample, sample_ids = matrix([r.vector for r in picked], width), np.array([r.vec_id for r in picked], "int64")
    pivots = sample[spread(sample, 0.0, PIVOTS)[0]] if len(sample) else sample

    @F.arrow_udf("struct<cell:int,apart:double,floor:double>")
    def place(some: pa.Array, ids: pa.Array, queries: pa.Array) -> pa.Array:
        points = matrix(some.to_pylist(), width)
        apart = np.stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])
        floor = np.full(len(points), -np.inf)
        asked = np.flatnonzero(queries.to_numpy(zero_copy_only=False))
        if len(sample) > k and len(asked):
            known = points[asked] @ sample.T
            known[ids.to_numpy()[asked][:, None] == sample_ids[None, :]] = -np.inf
            floor[asked] = np.partition(known, -k, axis=1)[:, -k]
        return pa.StructArray.from_arrays(
            [pa.array(apart.argmin(axis=0), pa.int32()), pa.array(apart.min(axis=0)), pa.array(floor)], ["cell", "apart", "floor"]
        )

    placed = written(rows.select("*", place("vector", "vec_id", "is_query").alias("p")).select("vec_id", "vector", "is_query", "p.*"), "vector-cells")
    asked = F.col("is_query")
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("apart").alias("radius"),
        F.count(F.when(asked, 1)).alias("queries"),
        F.max(F.when(asked, F.col("apart"))).alias("query_radius"),
        F.min(F.when(asked, F.col("floor"))).alias("floor"),
    ).collect()
    none = np.zeros(0, int)
    reachable = [
        (q.cell, d.cell, -(-d.n // DATA_BLOCK))
        for q in cells
        if q.queries
        for d in cells
        if _bound(Node(none, pivots[q.cell], q.query_radius, []), Node(none, pivots[d.cell], d.radius, [])) >= q.floor
    ]
    spark = vectors.sparkSession
    meets = F.broadcast(spark.createDataFrame(reachable, "cell int, data_cell int, parts long"))
    sizes = F.broadcast(spark.createDataFrame([(c.cell, -(-c.n // DATA_BLOCK)) for c in cells], "cell int, parts long"))
    chunks = max(1, -(-sum(c.queries for c in cells) // QUERY_BLOCK))
    mixed = F.xxhash64("vec_id")
    queries = (
        placed.where(asked)
        .join(meets, "cell")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "floor", "data_cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(mixed, F.lit(chunks)).alias("chunk"))
    )
    data = placed.join(sizes, "cell").select(
        "vec_id", "vector", F.col("cell").alias("data_cell"), F.pmod(mixed, F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"),
    )

    def block(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        query_ids = some["query_id"].to_numpy("int64")
        scores, ids = search(
            matrix(some["query"], width), query_ids, some["floor"].to_numpy(float),
            matrix(others["vector"], width), others["vec_id"].to_numpy("int64"), k,
        )
        found = np.isfinite(scores)
        owner = np.broadcast_to(query_ids[:, None], scores.shape)
        return pd.DataFrame({"query_id": owner[found], "vec_id": ids[found], "score": scores[found]})

    key = ["data_cell", "part", "chunk"]
    found = queries.groupBy(key).cogroup(data.groupBy(key)).applyInPandas(block, "query_id long, vec_id long, score double")
    best = top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
