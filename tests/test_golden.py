"""A 23-row listening log small enough to check by hand.

Users t1 to t3 are held out; their histories are numbered by song id.  In
training N = 6 and the listener counts are A 5, B 4, C 3, D 2, E 1.
"""

from fractions import Fraction as Fr

import pytest

from tastegraph.operators import evaluate, models, pairs, split

PLAYS = {
    "u1": "A:3 B:1 C:2",
    "u2": "A:1 B:5",
    "u3": "A:2 C:1 D:1",
    "u4": "A:1 B:1 D:4",
    "u5": "B:2 C:1 E:1",
    "u6": "A:7",
    "t1": "A:1 B:2 C:1 E:1",
    "t2": "B:1 D:3 F:1",
    "t3": "C:1",
}

# driver, also: co_count, adjust_p, support, confidence, lift (all on training)
PAIRS = {
    ("A", "B"): (3, Fr(3, 2), Fr(1, 2), Fr(3, 5), Fr(9, 10)),
    ("A", "C"): (2, Fr(1), Fr(1, 3), Fr(2, 5), Fr(4, 5)),
    ("A", "D"): (2, Fr(3, 2), Fr(1, 3), Fr(2, 5), Fr(6, 5)),
    ("B", "A"): (3, Fr(6, 5), Fr(1, 2), Fr(3, 4), Fr(9, 10)),
    ("B", "C"): (2, Fr(1), Fr(1, 3), Fr(1, 2), Fr(1)),
    ("B", "D"): (1, Fr(3, 5), Fr(1, 6), Fr(1, 4), Fr(3, 4)),
    ("B", "E"): (1, Fr(6, 5), Fr(1, 6), Fr(1, 4), Fr(3, 2)),
    ("C", "A"): (2, Fr(3, 5), Fr(1, 3), Fr(2, 3), Fr(4, 5)),
    ("C", "B"): (2, Fr(3, 4), Fr(1, 3), Fr(2, 3), Fr(1)),
    ("C", "D"): (1, Fr(3, 5), Fr(1, 6), Fr(1, 3), Fr(1)),
    ("C", "E"): (1, Fr(6, 5), Fr(1, 6), Fr(1, 3), Fr(2)),
    ("D", "A"): (2, Fr(3, 5), Fr(1, 3), Fr(1), Fr(6, 5)),
    ("D", "B"): (1, Fr(3, 10), Fr(1, 6), Fr(1, 2), Fr(3, 4)),
    ("D", "C"): (1, Fr(2, 5), Fr(1, 6), Fr(1, 2), Fr(1)),
    ("E", "B"): (1, Fr(3, 10), Fr(1, 6), Fr(1), Fr(3, 2)),
    ("E", "C"): (1, Fr(2, 5), Fr(1, 6), Fr(1), Fr(2)),
}


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for user, plays in PLAYS.items():
        for p in plays.split():
            item, count = p.split(":")
            rows.append((user, item, int(count)))
    taste = spark.createDataFrame(rows, "user_id string, song_id string, play_count int")
    panel = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "user_id string")
    return taste, panel


@pytest.fixture(scope="module")
def training(log):
    taste, panel = log
    return split.training_anti_join(taste, panel)


def _lists(df, key="driver_id", value="also_id"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], set()).add(r[value])
    return out


def test_pair_counts_and_scores(training):
    got = {(r.driver_id, r.also_id): r.co_count for r in pairs.cooccurrence_rows(training).collect()}
    assert got == {k: v[0] for k, v in PAIRS.items()}
    scores = {(r.driver_id, r.also_id): r.adjust_p for r in models.nb_scores(training, 0.1).collect()}
    assert set(scores) == set(PAIRS)
    for k, v in PAIRS.items():
        assert scores[k] == pytest.approx(float(v[1]), rel=1e-12)


def test_rule_measures(training):
    rules = models.association_rules(training, min_support=0.0, min_confidence=0.0).collect()
    got = {(r.prerule, r.postrule): (r.support, r.confidence, r.lift) for r in rules}
    assert set(got) == set(PAIRS)
    for k, v in PAIRS.items():
        assert got[k] == pytest.approx(tuple(float(x) for x in v[2:]), rel=1e-12)


def test_top2_lists(training):
    cf = _lists(models.cf_top_k(pairs.cooccurrence_rows(training), 2))
    assert cf == {"A": {"B", "C"}, "B": {"A", "C"}, "C": {"A", "B"}, "D": {"A", "B"}, "E": {"B", "C"}}
    nb = _lists(models.nb_top_k(models.nb_scores(training, 0.1), 2))
    assert nb == {"A": {"B", "D"}, "B": {"A", "E"}, "C": {"E", "B"}, "D": {"A", "C"}, "E": {"C", "B"}}
    strict = _lists(models.nb_top_k(models.nb_scores(training, 0.4), 2))
    assert strict["A"] == {"B"}  # A to C sits exactly on 0.4 * 5 and is dropped
    ar = _lists(models.ar_top_k(models.association_rules(training, min_confidence=0.5), 2))
    assert ar == {"A": {"B"}, "B": {"A", "C"}, "C": {"A", "B"}, "D": {"A", "B"}, "E": {"B", "C"}}


def test_held_out_halves(log):
    taste, panel = log
    numbered = split.number_history(split.holdout_interactions(taste, panel), order_by="song_id")
    seeds = _lists(split.seed_half(numbered), "user_id", "song_id")
    targets = _lists(split.target_half(numbered), "user_id", "song_id")
    assert seeds == {"t1": {"A", "B"}, "t2": {"B"}}
    assert targets == {"t1": {"C", "E"}, "t2": {"D", "F"}, "t3": {"C"}}


def test_evaluation_hits(log, training):
    taste, panel = log
    numbered = split.number_history(split.holdout_interactions(taste, panel), order_by="song_id")
    seeds, targets = split.seed_half(numbered), split.target_half(numbered)
    cases = {
        "cf": (models.cf_top_k(pairs.cooccurrence_rows(training), 2), ["co_count"], 6, {("t1", "A", "C"), ("t1", "B", "C")}),
        "nb": (models.nb_top_k(models.nb_scores(training, 0.1), 2), ["co_count", "adjust_p"], 6, {("t1", "B", "E")}),
        "nb4": (models.nb_top_k(models.nb_scores(training, 0.4), 2), ["co_count", "adjust_p"], 5, {("t1", "B", "C")}),
        "ar": (models.ar_top_k(models.association_rules(training, min_confidence=0.5), 2), ["confidence"], 5, {("t1", "B", "C")}),
    }
    for name, (model, scores, n_rows, hits) in cases.items():
        rows = evaluate.evaluate_model(model, seeds, targets, scores).collect()
        assert len(rows) == n_rows, name
        assert {(r.user_id, r.item_id, r.also_id) for r in rows if r.predicted_song} == hits, name


def test_hit_metrics_of_cf(log, training):
    taste, panel = log
    numbered = split.number_history(split.holdout_interactions(taste, panel), order_by="song_id")
    seeds, targets = split.seed_half(numbered), split.target_half(numbered)
    model = models.cf_top_k(pairs.cooccurrence_rows(training), 2)
    ev = evaluate.evaluate_model(model, seeds, targets, ["co_count"])
    m = {r.cutoff: r for r in evaluate.hit_metrics(ev, targets, "cf", 2).collect()}
    # rank 1: (t1,A,B) (t1,B,A) (t2,B,A); rank 2: (t1,A,C) (t1,B,C) (t2,B,C)
    assert (m[1].predictions, m[1].hits) == (3, 0)
    assert (m[2].predictions, m[2].hits) == (6, 2)
    assert m[2].precision == pytest.approx(2 / 6)
    assert m[2].recall == pytest.approx(1 / 5)  # one distinct (t1, C) over five target rows
    assert m[2].user_hit_rate == pytest.approx(1 / 3)


def test_lift_lists_and_model_overlap(training):
    rules = models.association_rules(training, min_support=0.0, min_confidence=0.0)
    lift = _lists(models.ar_top_k_by_lift(rules, 2))
    assert lift["A"] == {"D", "B"} and lift["C"] == {"E", "B"}  # C to B and C to D tie on lift; B is more confident
    cf = models.cf_top_k(pairs.cooccurrence_rows(training), 2)
    nb = models.nb_top_k(models.nb_scores(training, 0.1), 2)
    got = {r.driver_id: (r.n_shared, r.n_union) for r in models.list_overlap(cf, nb).collect()}
    assert got == {"A": (1, 3), "B": (1, 3), "C": (1, 3), "D": (1, 3), "E": (2, 2)}
