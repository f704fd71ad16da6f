"""Physical plans: per-group top-k is limited before the shuffle, and nothing
falls back to Python evaluation, a cartesian product or a nested-loop join."""

import os
import re

import pytest

from tastegraph import jobs
from tastegraph.operators.pairs import unordered_pairs

PURE_JOBS = [
    "cooccurrence_rows", "cooccurrence_users", "cf_top10", "nb_scores", "nb_top10",
    "cf_top10_thresholded", "association_rules", "ar_top10_mined", "ar_top10_imported",
    "jaccard_top10", "cosine_top10", "item_listeners", "driver_thresholds", "total_users",
    "song_play_stats", "user_history_stats", "play_count_histogram", "taste_quality_report",
    "holdout_interactions", "training_not_in", "training_anti_join", "lowercase_split",
    "number_history", "seed_half", "target_half", "popularity_top10", "user_top10_from_cf",
    "similar_users_top10", "artist_cooccurrence", "cf_top10_with_titles", "catalog_song_entries",
    "cold_start_songs", "orphan_triplets", "daily_trending_songs", "listening_sessions",
    "approx_item_listeners", "approx_play_count_quantiles", "heavy_hitter_songs",
    "minhash_similar_songs", "scan_taste_tsv", "delivery_new_listeners",
]
TOP_K_JOBS = ["cf_top10", "nb_top10", "cf_top10_thresholded", "ar_top10_mined", "jaccard_top10",
              "cosine_top10", "user_top10_from_cf", "similar_users_top10", "daily_trending_songs"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_slow_operators(spark, data_root, name):
    plan = _plan(spark, os.path.join(data_root, "sf0.001"), name)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", TOP_K_JOBS)
def test_top_k_is_limited_before_the_shuffle(spark, data_root, name):
    plan = _plan(spark, os.path.join(data_root, "sf0.001"), name)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_joined_pairs_are_counted_where_their_lists_arrive(spark, data_root):
    """Only lists of songs are shuffled by song, never a row for each joined pair."""
    taste = spark.read.parquet(os.path.join(data_root, "sf0.001", "taste.parquet"))
    plan = unordered_pairs(taste)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    pairs_of_songs = {("song_id", "song_id"), ("rare", "common"), ("song_lo", "song_hi")}
    assert keys and not [k for k in keys if tuple(re.findall(r"(\w+)#", k)) in pairs_of_songs]
