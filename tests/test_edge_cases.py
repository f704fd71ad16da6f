"""Behaviour on the awkward inputs: NULLs, repeats, boundaries, empty tables."""

import pytest

from tastegraph.operators import counts, models, pairs, split

SCHEMA = "user_id string, song_id string, play_count int"


def df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_ids_are_compared_exactly(spark):
    taste = df(spark, [("Ab", "S1", 1), ("ab", "S1", 1), ("ab", "S1 ", 1)])
    assert counts.total_users(taste).first().n_users == 2
    lowered = split.lowercase_split(taste, df(spark, [("ab",)], "user_id string"))
    assert {r.side for r in lowered.collect()} == {"test"}


def test_not_in_and_anti_join_treat_null_users_differently(spark):
    taste = df(spark, [("1", "A", 1), ("2", "A", 1), (None, "A", 1)])
    panel = df(spark, [("1",)], "user_id string")
    assert sorted(r.user_id for r in split.training_not_in(taste, panel).collect()) == ["2"]
    kept = [r.user_id for r in split.training_anti_join(taste, panel).collect()]
    assert sorted(kept, key=lambda v: (v is not None, v or "")) == [None, "2"]
    with_null = df(spark, [("1",), (None,)], "user_id string")
    assert split.training_not_in(taste, with_null).count() == 0
    empty = spark.createDataFrame([], "user_id string")
    assert split.training_not_in(taste, empty).count() == 3


def test_repeated_history_item_counts_once(spark):
    taste = df(spark, [("t", "A", 1), ("t", "A", 2), ("t", "B", 1)])
    numbered = split.number_history(taste).collect()
    assert sorted((r.song_id, r.play_count) for r in numbered) == [("A", 3), ("B", 1)]
    assert sorted(r.rank for r in numbered) == [1, 2]


def test_rows_and_users_modes(spark):
    taste = df(spark, [("u", "A", 1), ("u", "A", 1), ("u", "B", 1)])
    rows = {(r.driver_id, r.also_id): r.co_count for r in pairs.cooccurrence_rows(taste).collect()}
    users = {(r.driver_id, r.also_id): r.co_count for r in pairs.cooccurrence_users(taste).collect()}
    assert rows[("A", "B")] == 2 and users[("A", "B")] == 1


def test_null_play_count_breaks_symmetry(spark):
    taste = df(spark, [("u", "A", 1), ("u", "B", None)])
    rows = {(r.driver_id, r.also_id) for r in pairs.cooccurrence_rows(taste).collect()}
    assert rows == {("B", "A")}


def test_thresholds_are_exact(spark):
    # driver D with 10 listeners; C1 shares 1, C2 shares 2
    rows = [(f"u{i}", "D", 1) for i in range(10)] + [("u0", "C1", 1), ("u0", "C2", 1), ("u1", "C2", 1)]
    taste = df(spark, rows)
    nb = {r.also_id for r in models.nb_scores(taste, 0.1).where("driver_id = 'D'").collect()}
    assert nb == {"C2"}
    ar = {r.postrule for r in models.association_rules(taste).where("prerule = 'D'").collect()}
    assert ar == {"C2"}
    # 100 listeners, 29 shared, factor 0.29: exactly on the boundary, so dropped
    rows = [(f"u{i}", "D", 1) for i in range(100)] + [(f"u{i}", "X", 1) for i in range(29)]
    kept = models.nb_scores(df(spark, rows), 0.29).where("driver_id = 'D'").count()
    assert kept == 0


def test_zero_divisor_gives_null_score_ranked_last(spark):
    taste = df(spark, [("u1", "A", 1), ("u1", "B", 1), ("u2", "A", 1), ("u2", "B", 1)])
    scores = models.nb_scores(taste, 0.1).collect()
    assert {r.p_n for r in scores} == {0.0}
    assert all(r.adjust_p is None for r in scores)
    top = models.nb_top_k(models.nb_scores(taste, 0.1), 10).collect()
    assert len(top) == 2


def test_empty_input_gives_empty_models(spark):
    taste = spark.createDataFrame([], SCHEMA)
    assert counts.total_users(taste).first().n_users == 0
    assert models.cf_top_k(pairs.cooccurrence_rows(taste)).count() == 0
    assert models.nb_top_k(models.nb_scores(taste)).count() == 0
    assert models.association_rules(taste).count() == 0
    assert counts.play_count_histogram(taste).count() == 9


@pytest.mark.parametrize("block_size", [1, 2, 3, 5])
def test_blocked_pairs_equal_plain_join(spark, block_size):
    rows = [(f"u{u}", f"S{(u * 7 + i * 3) % 23}", (i % 4) or None) for u in range(6) for i in range(4 + 3 * u)]
    rows += [("u0", "S1", 2), ("u0", "S1", 2), (None, "S2", 1), ("u1", None, 1)]
    taste = df(spark, rows)
    plain = pairs.cooccurrence_rows(taste, block_size=10_000).collect()
    blocked = pairs.cooccurrence_rows(taste, block_size=block_size).collect()
    assert sorted(plain) == sorted(blocked)
    plain_u = pairs.cooccurrence_users(taste, block_size=10_000).collect()
    assert sorted(plain_u) == sorted(pairs.cooccurrence_users(taste, block_size=block_size).collect())
