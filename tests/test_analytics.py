"""Sketches, graph jobs and user-driven lists checked against brute force."""

import os

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tastegraph.operators import graph, models, pairs, sketches, split
from tastegraph.tables import read_table


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, read_table(spark, folder, "taste"), read_table(spark, folder, "test_panel")


def test_approx_listeners_within_bounds(small):
    _, taste, _ = small
    est = {r.song_id: r.n_listeners_est for r in sketches.approx_item_listeners(taste).collect()}
    exact = {r.song_id: r.n for r in taste.where("song_id is not null").groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= (0.15 * n if n >= 100 else 5)


def test_pagerank_matches_power_iteration(small):
    _, taste, _ = small
    co = pairs.cooccurrence_users(taste)
    edges = co.select(F.col("driver_id").alias("src"), F.col("also_id").alias("dst"), F.col("co_count").alias("weight"))
    pr = {r.song_id: r.pr for r in graph.pagerank(edges).collect()}
    rows = edges.collect()
    nodes = sorted({r.src for r in rows})
    pos = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        m[pos[r.dst], pos[r.src]] = r.weight
    m /= m.sum(axis=0, keepdims=True)
    v = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        v = 0.15 / len(nodes) + 0.85 * m @ v
    assert sum(pr.values()) == pytest.approx(1.0, rel=1e-6)
    for n in nodes:
        assert pr[n] == pytest.approx(v[pos[n]], rel=1e-4)


def test_components_match_union_find(small):
    _, taste, _ = small
    links = pairs.cooccurrence_users(taste).where("co_count >= 2 and driver_id < also_id").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = find(r.driver_id), find(r.also_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    spark_links = pairs.cooccurrence_users(taste).where("co_count >= 2 and driver_id < also_id")
    comp = graph.connected_components(spark_links.select(F.col("driver_id").alias("src"), F.col("also_id").alias("dst")))
    got = {r.song_id: r.component for r in comp.collect()}
    members = {}
    for n in parent:
        members.setdefault(find(n), set()).add(n)
    assert set(got) == set(parent)
    for n in parent:
        assert got[n] == min(members[find(n)])


def test_rules_agree_with_fpgrowth(spark):
    # a made-up log: 40 users, each with 2 to 5 of 12 songs
    rows = [(f"u{u}", f"S{(u * k + k * k) % 12}", 1) for u in range(40) for k in range(1, 2 + u % 4 + 1)]
    taste = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    baskets = taste.where("user_id is not null and song_id is not null").groupBy("user_id").agg(
        F.array_distinct(F.collect_list("song_id")).alias("items")
    )
    fp = FPGrowth(itemsCol="items", minSupport=0.05, minConfidence=0.2).fit(baskets)
    expected = {
        (r.antecedent[0], r.consequent[0]): (r.confidence, r.lift)
        for r in fp.associationRules.where(F.size("antecedent") == 1).collect()
    }
    ours = models.association_rules(taste, min_support=0.05, min_confidence=0.2).collect()
    got = {(r.prerule, r.postrule): (r.confidence, r.lift) for r in ours}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
