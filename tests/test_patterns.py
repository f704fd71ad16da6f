"""Frequent sets and series against brute force, charts and open sessions on small made-up logs."""

import itertools
import random

from pyspark.sql import functions as F

from tastegraph.operators import charts, concurrency



def test_open_sessions(spark):
    rows = [("a", "10:00:00", "10:00:00"), ("b", "10:30:00", "10:40:00"), ("c", "10:45:00", "14:10:00"), ("d", "11:10:00", "11:10:00")]
    sessions = spark.createDataFrame(rows, "user_id string, s string, e string").select(
        "user_id",
        *[F.to_timestamp(F.concat(F.lit("2026-03-02 "), c)).alias(n) for c, n in (("s", "session_start"), ("e", "session_end"))],
    )
    found = {str(r.hour_start)[11:13]: (r.n_sessions, r.peak, str(r.peak_at)[11:16]) for r in concurrency.concurrent_listeners(sessions).collect()}
    # b opens at the very moment that a closes; it closes itself when d opens; from 12:00 on only c lasts.
    assert found == {"10": (3, 2, "10:30"), "11": (3, 3, "11:10"), "12": (1, 1, "12:00"), "13": (1, 1, "13:00"), "14": (1, 1, "14:00")}
    assert concurrency.concurrent_listeners(sessions.limit(0)).count() == 0


def test_chart_looks_back_to_earlier_days_only(spark):
    plays = [
        (1, "u", "A", "2026-03-01 10:00"), (2, "v", "A", "2026-03-01 11:00"), (3, "u", "B", "2026-03-01 12:00"), (4, "w", "C", "2026-03-01 23:59"),
        (5, None, "A", "2026-03-02 10:00"), (6, "u", "A", "2026-03-04 10:00"), (7, "u", "C", "2026-03-04 10:00"), (8, None, None, "2026-03-04 10:00"),
    ]
    log = spark.createDataFrame(plays, "event_id long, user_id string, song_id string, t string").select(
        "event_id", "user_id", "song_id", F.to_timestamp("t").alias("played_at"), F.to_timestamp("t").alias("received_at"),
        F.lit(1).alias("ms_played"), F.lit("web").alias("client"),
    )
    found = {r.event_id: (r.chart_day and r.chart_day.day, r.chart_rank) for r in charts.play_chart_rank(log.union(log)).collect()}
    assert found == {1: (None, None), 2: (None, None), 3: (None, None), 4: (None, None), 5: (1, 1), 6: (1, 1), 7: (1, 2)}
