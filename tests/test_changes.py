"""The change feed on repeated rows and NULLs, and its replay."""

import pytest

from tastegraph.sources import changes

SCHEMA = "user_id string, song_id string, play_count int"


def test_feed_counts_repeated_rows_and_replays(spark):
    old = [("u", "A", 1), ("u", "A", 1), ("u", "A", 1), ("v", None, None), ("w", "B", 2)]
    new = [("u", "A", 1), ("v", None, None), ("v", None, None), ("w", "B", 3)]
    before, after = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    feed = changes.change_feed(before, after)
    assert {tuple(r) for r in feed.collect()} == {
        ("u", "A", 1, "delete", 2), ("v", None, None, "insert", 1), ("w", "B", 2, "delete", 1), ("w", "B", 3, "insert", 1),
    }
    key = lambda r: tuple(map(str, r))
    assert sorted(changes.replay(before, feed).collect(), key=key) == sorted(after.collect(), key=key)
    back = {(*r[:3], r.n_rows): r.change for r in changes.change_feed(after, before).collect()}
    assert back == {(*r[:3], r.n_rows): {"insert": "delete", "delete": "insert"}[r.change] for r in feed.collect()}
    assert changes.change_feed(before, before).count() == 0
    with pytest.raises(Exception, match="does not hold"):
        changes.replay(after, feed).collect()
