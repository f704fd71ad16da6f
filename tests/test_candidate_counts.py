"""Candidates counted per driver song: equal to the whole pair table, and never shuffled as pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import models, pairs


@pytest.fixture(scope="module")
def taste(spark):
    """Made-up listening rows: three songs that nearly all play, repeated rows, NULL counts and NULL ids."""
    rng = random.Random(7)
    rows = []
    for user in range(60):
        songs = ["H1", "H2", "H3"][: rng.randint(1, 3)] + [f"S{rng.randint(0, 40)}" for _ in range(rng.randint(0, 12))]
        rows += [(f"u{user}", song, rng.choice([1, 2, None])) for song in songs]
    rows += [(None, "H1", 1), ("u1", None, 1)]
    return spark.createDataFrame(rows, "user_id string, song_id string, play_count int").repartition(3)


@pytest.mark.parametrize("hit_listeners, block_size", [(10_000, 2048), (30, 2048), (30, 4), (1, 4)])
def test_counts_equal_the_pair_table(taste, hit_listeners, block_size):
    counts, songs = pairs.candidate_counts(taste, hit_listeners=hit_listeners, block_size=block_size)
    named = pairs.named_candidates(counts, songs)
    users = {tuple(r) for r in pairs.cooccurrence_users(taste).collect()}
    rows = {tuple(r) for r in pairs.cooccurrence_rows(taste).collect()}
    found = named.select("driver_id", "also_id", "n_users", "co_count", "listeners", "also_listeners").collect()
    assert len(found) == len(users) and {tuple(r)[:3] for r in found} == users
    assert {(r.driver_id, r.also_id, r.co_count) for r in found if r.co_count} == rows
    listeners = {r.song_id: r.n for r in taste.groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all((r.listeners, r.also_listeners) == (listeners[r.driver_id], listeners[r.also_id]) for r in found)


def test_shared_counts_keep_every_list(taste):
    """Leaving out pairs where they are counted changes no list of the three models."""
    counts, songs = models.shared_counts(taste, 2)
    built = models.models_from_counts(counts, songs, taste, 2)
    assert sorted(built["cf"].collect()) == sorted(models.cf_top_k(pairs.cooccurrence_rows(taste), 2).collect())
    assert sorted(built["nb"].collect()) == sorted(models.nb_top_k(models.nb_scores(taste), 2).collect())
    assert sorted(built["ar"].collect()) == sorted(models.ar_top_k(models.association_rules(taste), 2).collect())
    assert counts.count() < pairs.cooccurrence_users(taste).count()


@pytest.mark.parametrize("lists", [models.cf_lists])
def test_candidates_are_ranked_where_they_are_counted(taste, lists):
    """Between counting and the first ranking, nothing is shuffled."""
    plan = lists(taste)._jdf.queryExecution().executedPlan().toString()
    ranked = plan[plan.rindex("WindowGroupLimit"):]
    assert "HashAggregate" in ranked and "Exchange" not in ranked[: ranked.index("HashAggregate")]
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert keys and not [k for k in keys if re.findall(r"(\w+)#", k) in (["song_lo", "song_hi"], ["driver", "also"])]


@pytest.mark.parametrize("count", [pairs.unordered_pairs, lambda taste: pairs.candidate_counts(taste)[0]])
def test_pairs_are_counted_without_user_ids(taste, count):
    """User ids, most of the bytes of a listening row, are left behind before pairs are formed."""
    plan = count(taste)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "user_id" not in plan
