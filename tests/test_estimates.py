"""Estimates held against exact counts, and results that need more than one step of plain counting."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tastegraph import jobs
from tastegraph.operators import sketches
from tastegraph.tables import read_table

LISTENS = "user_id string, song_id string, play_count int"


def test_total_users_within_two_percent(spark):
    users = spark.range(60_000).select(F.concat(F.lit("u"), F.col("id") % 20_000).alias("user_id"))
    assert sketches.approx_total_users(users).first()[0] == pytest.approx(20_000, rel=0.02)
    assert sketches.approx_total_users(users.limit(0)).first()[0] == 0


def test_listener_estimates_are_exact_for_few_and_close_for_many(spark):
    rows = spark.range(30_000).select(F.concat(F.lit("u"), F.col("id")).alias("user_id"), F.lit("hit").alias("song_id"))
    few = spark.createDataFrame([("a", "rare"), ("a", "rare"), ("b", "rare"), (None, "rare"), (None, "nobody"), ("a", None)], "user_id string, song_id string")
    got = {r.song_id: r.n_listeners_est for r in sketches.approx_item_listeners(rows.unionByName(rows).unionByName(few)).collect()}
    assert got["rare"] == 2 and got["nobody"] == 0 and set(got) == {"hit", "rare", "nobody"}
    assert got["hit"] == pytest.approx(30_000, rel=0.05)


def test_quantiles_are_play_counts_of_the_right_rank(spark):
    rows = [("u", "S", i * 7 % 1000) for i in range(1000)] + [("u", "S", None), ("u", "T", 5), ("u", None, 1), ("u", "U", None)]
    got = {r.song_id: r for r in sketches.approx_play_count_quantiles(spark.createDataFrame(rows, LISTENS)).collect()}
    assert set(got) == {"S", "T"} and tuple(got["T"])[1:] == (1, 5, 5)
    assert got["S"].n_counts == 1000
    assert abs(got["S"].p50 - 499) <= 11 and abs(got["S"].p90 - 899) <= 11


def test_sampled_pair_counts_scale_up_to_the_full_ones(spark):
    taste = spark.range(20_000).select(
        F.concat(F.lit("u"), F.col("id")).alias("user_id"), F.explode(F.array(F.lit("A"), F.lit("B"))).alias("song_id"), F.lit(1).alias("play_count")
    )
    got = sketches.sampled_cooccurrence_estimate(taste).collect()
    assert {(r.driver_id, r.also_id) for r in got} == {("A", "B"), ("B", "A")}
    assert all(r.co_count_est == pytest.approx(20_000, rel=0.1) and r.co_count_est == r.sampled_count * 10 for r in got)


def test_coverage_counts_the_songs_of_the_lists(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    played = read_table(spark, folder, "taste").agg(F.count_distinct("song_id")).first()[0]
    got = {r.model: r for r in jobs.recommendation_coverage(spark, folder).collect()}
    lists = {"cf": jobs.cf_top10(spark, folder), "nb": jobs.nb_top10(spark, folder), "ar": jobs.ar_top10_mined(spark, folder)}
    assert set(got) == set(lists)
    for name, top in lists.items():
        drivers, also = top.agg(F.count_distinct(top.columns[0]), F.count_distinct(top.columns[1])).first()
        assert got[name].n_drivers == drivers
        assert got[name].n_recommended == pytest.approx(also, rel=0.02)  # tied songs may change places
        assert got[name].coverage == pytest.approx(got[name].n_recommended / played)


def test_sweep_equals_one_evaluation_per_factor(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sweep = {(r.factor, r.cutoff): r for r in jobs.nb_factor_sweep(spark, folder).collect()}
    assert set(sweep) == {(f, c) for f in (0.1, 0.2, 0.3, 0.4, 0.5) for c in range(1, 11)}
    for factor in (0.1, 0.3):
        flagged = jobs.evaluate_nb(spark, folder, factor=factor).groupBy("rank").agg(F.count("*").alias("n"), F.sum("predicted_song").alias("hits"))
        rows = flagged.collect()
        for cutoff in (1, 5, 10):
            assert sweep[factor, cutoff].predictions == sum(r.n for r in rows if r["rank"] <= cutoff)
            assert sweep[factor, cutoff].hits == sum(r.hits for r in rows if r["rank"] <= cutoff)


def test_song_vectors_place_shared_audiences_together(spark, tmp_path):
    # made up: two groups of listeners, each with its own five songs
    rows = [(f"u{u}", f"{'AB'[u % 2]}{s}", 3) for u in range(60) for s in range(5) if (u // 2 + s) % 5]
    spark.createDataFrame(rows, LISTENS).write.parquet(f"{tmp_path}/taste.parquet")
    vectors = {r.song_id: r.features for r in jobs.latent_factor_song_vectors(spark, str(tmp_path)).collect()}
    assert len(vectors) == 10

    def cosine(a, b):
        dot = sum(x * y for x, y in zip(vectors[a], vectors[b]))
        return dot / (sum(x * x for x in vectors[a]) * sum(x * x for x in vectors[b])) ** 0.5

    assert min(cosine("A0", f"A{i}") for i in range(1, 5)) > max(cosine("A0", f"B{i}") for i in range(5)) + 0.3
