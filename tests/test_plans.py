"""Whole jobs: stage behaviour on re-runs and agreement with their parts."""

import os

import pytest

from tastegraph.operators import models, pairs
from tastegraph.plans import evaluation
from tastegraph.plans import models as model_plan
from tastegraph.sources.stage import StageStore
from tastegraph.tables import read_table


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_table(spark, folder, "taste"), read_table(spark, folder, "test_panel")


def test_holdout_evaluation_keeps_its_stages_on_a_rerun(spark, small, scratch):
    taste, panel = small
    store = StageStore.fresh(spark, "test_holdout")
    first = sorted(evaluation.holdout_evaluation(taste, panel, store, f"{scratch}/exports").collect())
    again = sorted(evaluation.holdout_evaluation(taste, panel, store, f"{scratch}/exports").collect())
    assert first == again and len(first) > 0
    assert {r.model for r in first} == {"cf", "nb", "ar"}
    assert store.table("hit_metrics").count() == 30


def test_model_job_stops_when_a_stage_exists(spark, small):
    taste, _ = small
    store = StageStore.fresh(spark, "test_models")
    both = model_plan.cf_nb_models(taste, store)
    cf = sorted(both.where("model = 'cf'").drop("model", "adjust_p").collect())
    assert cf == sorted(models.cf_top_k(pairs.cooccurrence_rows(taste)).collect())
    with pytest.raises(Exception):
        model_plan.cf_nb_models(taste, store)


def test_sampling_is_seeded_and_binomial(spark, data_root):
    from tastegraph.operators import split

    taste = read_table(spark, os.path.join(data_root, "sf0.01"), "taste")
    n_users = taste.where("user_id is not null").select("user_id").distinct().count()
    first = {r.user_id for r in split.sample_users(taste, fraction=0.1, seed=7).collect()}
    again = {r.user_id for r in split.sample_users(taste, fraction=0.1, seed=7).collect()}
    other = {r.user_id for r in split.sample_users(taste, fraction=0.1, seed=8).collect()}
    assert first == again and first != other
    mean, sd = 0.1 * n_users, (n_users * 0.1 * 0.9) ** 0.5
    assert abs(len(first) - mean) <= 3.3 * sd
    capped = split.sample_users(taste, fraction=0.5, max_users=20, seed=7).count()
    assert capped <= 20


def test_split_sides_partition_the_rows(spark, data_root):
    from tastegraph.operators import split

    taste = read_table(spark, os.path.join(data_root, "sf0.01"), "taste")
    users, tagged = split.train_test_split(taste, fraction=0.1, seed=7)
    sampled = {r.user_id for r in users.collect()}
    rows = tagged.collect()
    assert len(rows) == taste.where("user_id is not null").count()
    assert all((r.side == "test") == (r.user_id in sampled) for r in rows)
