"""Daily charts, and the chart rank that a song had reached before each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.operators.events import UNIQUE_EVENTS_SQL, dedup_events, play_day
from tastegraph.operators.pairs import SONG_SALTS


def daily_listeners(unique_events: DataFrame) -> DataFrame:
    """Distinct listeners per ``day`` and ``song_id``, 0 where only logged-out plays exist."""
    per_user = unique_events.where(F.col("song_id").isNotNull()).select(play_day().alias("day"), "song_id", "user_id").distinct()
    return per_user.groupBy("day", "song_id").agg(F.count("user_id").alias("listeners"))


def daily_chart(listeners: DataFrame) -> DataFrame:
    """Adds ``chart_rank`` to :func:`daily_listeners`: 1 plus the songs with more listeners that day.

    Songs are counted per number of listeners first, so that a day's songs are
    never sorted in one task.  Songs without a listener are not on the chart
    and have no rank.
    """
    levels = listeners.where(F.col("listeners") > 0).groupBy("day", "listeners").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("day").orderBy(F.desc("listeners")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("day", "listeners", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("chart_rank"))
    return listeners.join(ranks, ["day", "listeners"], "left")


def play_chart_rank(events: DataFrame) -> DataFrame:
    """Every play of a song with its latest chart day and rank before the day of the play.

    What a play looks back to depends on its song and day alone, so the last
    value is carried along one row per song and day, and the plays are joined
    to the result.  A popular song's plays are spread over salts for that.
    """
    unique = dedup_events(events).where(F.col("song_id").isNotNull())
    charted = F.when(F.col("chart_rank").isNotNull(), F.struct("day", "chart_rank"))
    earlier = Window.partitionBy("song_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily_chart(daily_listeners(unique)).select(
        "song_id", "day", F.last(charted, ignorenulls=True).over(earlier).alias("known")
    )
    known = known.where(F.col("known").isNotNull()).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SONG_SALTS - 1))))
    salt = F.pmod(F.xxhash64("event_id"), F.lit(SONG_SALTS)).cast("int")
    plays = unique.select("event_id", "song_id", "played_at", play_day().alias("day"), salt.alias("salt"))
    return plays.join(known, ["song_id", "day", "salt"], "left").select(
        "event_id", "song_id", "played_at", F.col("known.day").alias("chart_day"), F.col("known.chart_rank").alias("chart_rank")
    )


# SQL statement of the looked-up ranks, over a view ``play_events``.
PLAY_CHART_RANK_SQL = """
WITH e AS (SELECT *, CAST(timezone('UTC', played_at) AS DATE) AS day FROM (""" + UNIQUE_EVENTS_SQL + """) WHERE song_id IS NOT NULL),
n AS (SELECT day, song_id, count(DISTINCT user_id) AS listeners FROM e GROUP BY 1, 2 HAVING count(user_id) > 0),
c AS (SELECT day, song_id, rank() OVER (PARTITION BY day ORDER BY listeners DESC) AS chart_rank FROM n)
SELECT event_id, e.song_id, played_at, max(c.day) AS chart_day, arg_max(chart_rank, c.day) AS chart_rank
FROM e LEFT JOIN c ON c.song_id = e.song_id AND c.day < e.day GROUP BY 1, 2, 3
"""
