"""Recordings merged from spellings and duplicate songs, against a plain count (all names are made up)."""

import random
from collections import Counter

from tastegraph.plans.recordings import recording_map, recording_top_k
from tastegraph.sources.stage import StageStore
from tastegraph.schemas import SONGS

CATALOG = [
    ("T1", "S3", " Straße ", "Zoë"), ("T2", "S1", "STRASSE", "ZOË  "), ("T0", "S9 ", "strasse", "zoë"),
    ("T3", "S4", "Straße", None), ("T4", "S5", " ", "Zoë"), ("T5", "S2", "Other", "Zoë"), ("T6", "S2", "Straße", "Zoë"),
]


def songs(spark):
    return spark.createDataFrame([(t, s, title, None, "A", artist, 2000, 1.0) for t, s, title, artist in CATALOG], SONGS)


def test_duplicates_share_the_smallest_id(spark):
    assert {tuple(r) for r in recording_map(songs(spark)).collect()} == {("S3", "S1"), ("S9", "S1")}


def test_lists_equal_a_plain_count(spark):
    pick = random.Random(2)
    rows = [(pick.choice([" u1", "U1", "u2", "u3\t", "u4", None, " "]), pick.choice(["S1", "S3 ", "S9", "S2", "S4", "S5", "X", ""])) for _ in range(60)]
    taste = spark.createDataFrame([(u, s, 1) for u, s in rows], "user_id string, song_id string, play_count int")
    found = recording_top_k(taste, songs(spark), StageStore.fresh(spark, "test_recordings"), 3).collect()
    heard = {}
    for u, s in rows:
        if u and u.strip() and s.strip():
            heard.setdefault(u.strip().lower(), set()).add({"S3": "S1", "S9": "S1"}.get(s.strip(), s.strip()))
    count = Counter((a, b) for own in heard.values() for a in own for b in own if a != b)
    expected = set()
    for driver in {a for a, _ in count}:
        best = sorted((-n, b) for (a, b), n in count.items() if a == driver)[:3]
        expected |= {(driver, b, -n, rank) for rank, (n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
