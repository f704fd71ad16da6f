"""Hard-negative search against brute force, with ties, copies and unusable rows."""

import math

import numpy as np
import pytest

from tastegraph.llm import negatives

SCHEMA = "vec_id long, vector array<double>, label int, is_anchor boolean, cell string"


def by_brute_force(rows, n_positives, k):
    found = set()
    for anchor, vector, label, asked in rows:
        if not asked:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other, _ in rows if i != anchor)
        for positive, name in [(-s, i) for s, i, other in scored if other == label][:n_positives]:
            suits = [(i, -s) for s, i, other in scored if other != label and 30 * positive <= -100 * s <= 90 * positive]
            found |= {(anchor, name, rank, i, positive, s) for rank, (i, s) in enumerate(suits[:k], 1)}
    return found


@pytest.mark.parametrize("first_rows", [20, 4096])
def test_equals_brute_force(spark, monkeypatch, first_rows):
    monkeypatch.setattr(negatives, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(negatives, "CELL_ROWS", 20)
    monkeypatch.setattr(negatives, "DATA_BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 10)
    random = np.random.default_rng(4)
    middles = random.integers(-9, 9, (6, 6))
    points = (middles[random.integers(0, 6, 600)] + random.integers(-3, 4, (600, 6))).astype(float)
    points[100:320] = points[0]  # copies of one vector under several labels
    rows = [(i, p.tolist(), int(random.integers(0, 4)), i % 12 == 0) for i, p in enumerate(points)]
    odd = [(None, [1.0] * 6, 1, True), (901, None, 1, True), (902, [1.0] * 6, None, True), (903, [math.nan] * 6, 1, True), (904, [None] * 6, 2, False)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd + [rows[0]]], SCHEMA)
    found = [tuple(r) for r in negatives.hard_negatives(table, 3, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == by_brute_force(rows, 3, 4)


def test_few_rows(spark):
    rows = [(1, [1.0, 2.0], 0, True, "x"), (2, [2.0], 0, False, "x"), (3, [1.0], 1, False, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in negatives.hard_negatives(table).collect()] == [(1, 2, 1, 3, 2.0, 1.0)]
    assert negatives.hard_negatives(table.limit(0)).count() == 0
    assert negatives.hard_negatives(table.where("vec_id != 2")).count() == 0


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([0.5, 7.0])
    found = list(negatives.cells_by_bound(first, second))
    assert [b for b, _, _ in found] == sorted((x + y for x in first for y in second), reverse=True)
    assert all(b == first[i] + second[j] for b, i, j in found)
