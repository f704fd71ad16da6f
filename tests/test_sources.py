"""Round trips of the comma-separated exports, stage modes and atomic publishing."""

import pytest

from tastegraph.sources import text_files
from tastegraph.sources.stage import StageStore


def test_holdout_round_trip_leaves_out_unsafe_ids(spark, scratch):
    # made-up ids, some with characters the comma-separated reader cannot take back
    rows = [("u1", "S1", 3), ("u1", "S1 ", None), (" u2", "S2", -1), ("u,3", "S3", 1), ("u4", None, 2), ('u"5', "S5", 1)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    left_out = text_files.export_holdout(df, f"{scratch}/holdout")
    back = text_files.read_holdout_csv(spark, f"{scratch}/holdout")
    assert sorted(back.collect(), key=str) == sorted(df.collect()[:3], key=str)
    assert left_out.count() == 3


def test_rules_round_trip_keeps_doubles(spark, scratch):
    rows = [(" A", "B", 1 / 3, 0.1 + 0.2, 1e-300), ("A", "B", 2 / 7, None, 12345.678901234567), ("A", "B", 2 / 7, None, 12345.678901234567)]
    df = spark.createDataFrame(rows, "prerule string, postrule string, support double, confidence double, lift double")
    text_files.export_rules(df, f"{scratch}/rules")
    back = text_files.read_rules_csv(spark, f"{scratch}/rules")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    narrow = text_files.scan_rules(df, narrow=True)
    assert dict(narrow.dtypes)["support"] == "float"


def test_stage_modes(spark):
    store = StageStore.fresh(spark, "test_modes")
    a = spark.range(3)
    store.save(a, "t", "error")
    with pytest.raises(Exception):
        store.save(a, "t", "error")
    store.save(spark.range(10), "t", "ignore")
    assert store.table("t").count() == 3
    store.save(spark.range(5), "t", "overwrite")
    assert store.table("t").count() == 5


def test_publish_replaces_a_table_read_by_its_own_update(spark):
    store = StageStore.fresh(spark, "test_publish")
    store.publish(spark.range(3), "t")
    store.publish(store.table("t").union(spark.range(10, 12)), "t")
    assert sorted(r.id for r in store.table("t").collect()) == [0, 1, 2, 10, 11]
