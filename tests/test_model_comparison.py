"""Hit metrics worked out by hand for two small models, and the exports of their rows."""

import glob

from tastegraph.operators.evaluate import compare_models, evaluate_model
from tastegraph.sources.text_files import export_evaluation, read_evaluation_csv


def flagged(spark, lists):
    model = spark.createDataFrame(lists, "driver_id string, also_id string, co_count long, rank int")
    seeds = spark.createDataFrame([("u", "A"), ("u", "B"), ("v", "A")], "user_id string, song_id string")
    targets = spark.createDataFrame([("u", "C"), ("u", "D"), ("v", "E"), ("w", "C")], "user_id string, song_id string")
    return evaluate_model(model, seeds, targets, ["co_count"]), targets


def test_two_models_side_by_side(spark):
    # Model one: A leads to C, then E; B leads to C. Model two: A leads to X only.
    one, targets = flagged(spark, [("A", "C", 9, 1), ("A", "E", 5, 2), ("B", "C", 3, 1)])
    two, _ = flagged(spark, [("A", "X", 1, 1)])
    rows = {(r.model, r.cutoff): tuple(r)[2:] for r in compare_models({"one": one, "two": two}, targets, 3).collect()}
    # u gets C from both seeds: two hits, one of the four targets; v gets C, which is none of v's.
    assert rows["one", 1] == (3, 2, 2 / 3, 1 / 4, 1 / 3, 1)
    # At rank 2, u and v both get E, which only v took up.
    assert rows["one", 2] == rows["one", 3] == (5, 3, 3 / 5, 2 / 4, 2 / 3, 2)
    assert rows["two", 1] == rows["two", 3] == (2, 0, 0.0, 0.0, 0.0, 1)


def test_export_sets_unsafe_ids_aside(spark, scratch):
    rows, _ = flagged(spark, [("A", "C", 9, 1), ("A", "com,ma", 5, 2), ("B", " C ", 3, 1)])
    left_out = export_evaluation(rows.repartition(3), f"{scratch}/one", single_file=True)
    assert {r.also_id for r in left_out.collect()} == {"com,ma"} and left_out.count() == 2
    assert len(glob.glob(f"{scratch}/one/part-*")) == 1
    back = read_evaluation_csv(spark, f"{scratch}/one", rows.schema)
    assert sorted(back.collect()) == sorted(rows.where("also_id != 'com,ma'").collect())
