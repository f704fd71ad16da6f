"""Learned hit probabilities: candidates against a plain version, and the gain over a constant guess."""

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tastegraph.plans.hit_probability import learned_hit_probability
from tastegraph.sources.stage import StageStore
from tastegraph.tables import read_table


def test_probabilities_beat_the_share_of_hits(spark, data_root):
    taste = read_table(spark, os.path.join(data_root, "sf0.01"), "taste")
    store = StageStore.fresh(spark, "test_hits")
    found = learned_hit_probability(taste, store).collect()
    groups = {r.user_id: r.part for r in store.table("user_groups").collect()}
    assert set(groups) == {r.user_id for r in taste.select("user_id").distinct().collect()} - {None}

    lists, seeds, targets = {}, {}, {}
    for model in ("cf", "nb", "ar"):
        for r in store.table(f"{model}_top10").collect():
            lists.setdefault(r.driver_id, set()).add(r.also_id)
    for name, halves in (("seed_half", seeds), ("target_half", targets)):
        for r in store.table(name).collect():
            halves.setdefault(r.user_id, set()).add(r.song_id)
    expected = {
        (user, song, int(song in targets.get(user, ())))
        for user, own in seeds.items()
        if groups[user] == "testing"
        for song in set().union(*[lists.get(s, set()) for s in own]) - own
    }
    assert len(found) == len(expected) and {(r.user_id, r.also_id, r.was_hit) for r in found} == expected

    share = store.table("suggestions").where("part = 'fitting'").agg(F.avg("was_hit")).first()[0]
    loss = lambda p, hit: -math.log(p if hit else 1 - p)
    learned, constant = (sum(loss(p(r), r.was_hit) for r in found) for p in (lambda r: r.p_hit, lambda r: share))
    assert all(0 < r.p_hit < 1 for r in found) and learned < constant
    assert PipelineModel.load(f"{store.location}/hit_model").stages[-1].numFeatures == 8


def test_few_or_no_listeners(spark):
    rows = [(None, "a", 1), ("u", None, 1), ("u", "a", None), ("u", "a", 2)]
    taste = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    assert learned_hit_probability(taste, StageStore.fresh(spark, "test_hits")).count() == 0
    assert learned_hit_probability(taste.limit(0), StageStore.fresh(spark, "test_hits")).count() == 0
