"""Graph analytics on the co-listening graph: PageRank and connected components.

Both are iterative DataFrame jobs.  The edge table is written once,
hash-partitioned by its source song, and every iteration joins it with the
current per-song values; each iteration's result is checkpointed to the
cluster's shared checkpoint folder, which cuts the lineage and lets a job
that loses an executor resume from the last finished iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 200,
) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``; every node has an out-edge.

    ``pr(a) = (1 - damping) / V + damping * sum_d pr(d) * w(d, a) / W(d)``,
    iterated until no value moves by more than ``tol`` relative, which leaves
    at most ``tol * damping / (1 - damping)`` to the fixed point.  Returns
    ``song_id, pr``; raises ``RuntimeError`` when ``max_iter`` passes are not
    enough.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = _checkpointed(
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight").cast("double") / F.col("out_w")).alias("w"))
        .repartition("src")
    )
    nodes = norm.select(F.col("src").alias("node")).distinct()
    n_nodes = nodes.count()
    teleport = (1.0 - damping) / n_nodes
    pr = _checkpointed(nodes.select(F.col("node").alias("src"), F.lit(1.0 / n_nodes).alias("pr")))
    for _ in range(max_iter):
        contrib = (
            norm.join(pr, "src")
            .groupBy(F.col("dst").alias("src"))
            .agg(F.sum(F.col("pr") * F.col("w")).alias("inflow"))
        )
        new = _checkpointed(
            nodes.select(F.col("node").alias("src"))
            .join(contrib, "src", "left")
            .select("src", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("pr"))
        )
        moved = (
            new.alias("n").join(pr.alias("o"), "src")
            .agg(F.max(F.abs(F.col("n.pr") - F.col("o.pr")) / F.col("o.pr")).alias("d"))
            .first()["d"]
        )
        pr = new
        if moved is None or moved < tol:
            return pr.select(F.col("src").alias("song_id"), "pr")
    raise RuntimeError(f"PageRank did not converge within {max_iter} passes")


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest node of every node's component, for undirected ``edges(src, dst)``.

    Alternates two star steps: every node first hangs its larger neighbours on
    the smallest node it knows, then its smaller ones.  Paths halve in length
    each round, so the rounds grow with the logarithm of a component's width,
    not with the width.  Hubs are joined to a one-row minimum instead of being
    gathered, so a node with millions of neighbours stays splittable.  These
    minimums grow with the graph, so they are never broadcast: the driver would
    have to hold those of every round.

    Returns ``node, component`` for every node that has an edge to another
    node; ids of any ordered type work, edges with a null end are ignored.
    Raises ``RuntimeError`` when ``max_rounds`` do not settle the components.
    """
    u, v = F.col("u"), F.col("v")

    def hang(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.min("v").alias("m"))

    stars = _checkpointed(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    before = None
    for _ in range(max_rounds):
        both = stars.union(stars.select(v.alias("u"), u.alias("v")))
        large = (
            both.join(hang(both).hint("merge"), "u")
            .where(v > u)
            .select(v.alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        lowest = hang(large)
        small = large.join(lowest.hint("merge"), "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        stars = _checkpointed(small.union(lowest.select("u", F.col("m").alias("v"))).distinct())
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            roots = stars.select(v.alias("node"), v.alias("component")).distinct()
            return stars.select(u.alias("node"), v.alias("component")).union(roots)
        before = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node of an undirected graph ``edges(src, dst)``.

    Returns ``song_id, component`` (the smallest id in the component) and
    ``component_size``; see :func:`component_roots` for the method.
    """
    labels = component_roots(edges, max_rounds)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("song_id"), "component", "component_size")
