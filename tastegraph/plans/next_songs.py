"""Which song follows which within a session, and how well that predicts later sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.ranking import top_k
from tastegraph.operators.events import LISTENING_SESSIONS_SQL, session_events
from tastegraph.sources.stage import StageStore


def followed_songs(events: DataFrame, test_days: int = 14) -> DataFrame:
    """``song_id, next_id, for_test, n``: how often one song directly follows a different one.

    Cases of sessions that start in the last ``test_days`` days before the
    latest start are for testing.
    """
    plays = session_events(events)
    session = Window.partitionBy("user_id", "session")
    following = F.lead("song_id").over(session.orderBy("played_at", "event_id"))
    starts = plays.groupBy("user_id", "session").agg(F.min("played_at").alias("start"))
    latest = starts.agg(F.max("start")).scalar()
    late = F.col("start") >= F.lit(latest) - F.expr(f"INTERVAL {test_days} DAYS")
    neighbours = plays.where(F.col("song_id").isNotNull()).withColumn("next_id", following)
    neighbours = neighbours.where(F.col("next_id") != F.col("song_id"))
    return (
        neighbours.join(starts, ["user_id", "session"])
        .groupBy("song_id", "next_id", late.alias("for_test"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def next_song_evaluation(events: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """Hit rates of the songs that most often followed, against the same most popular ones for every song."""
    followed = store.save(followed_songs(events), "followed_songs")
    training, cases = followed.where("not for_test"), followed.where("for_test").drop("for_test")
    order = [F.desc("n"), F.asc("next_id")]
    follow = store.save(top_k(training, ["song_id"], order, k).select("song_id", "next_id", "rank"), "follow_lists")
    overall = training.groupBy("next_id").agg(F.sum("n").alias("n")).orderBy(*order).limit(k)
    popular = store.save(top_k(overall.withColumn("all", F.lit(0)), ["all"], order, k).select("next_id", "rank"), "popular_list")

    listed = follow.select("song_id").distinct().withColumn("listed", F.lit(True))
    ranked = {
        "follow": cases.join(follow, ["song_id", "next_id"], "left").join(listed, "song_id", "left"),
        "popular": cases.join(popular, "next_id", "left").withColumn("listed", popular.agg(F.count(F.lit(1)) > 0).scalar()),
    }
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    out = None
    for model, rows in ranked.items():
        hits = F.array(*[total(F.col("rank") <= cutoff) for cutoff in range(1, k + 1)])
        sums = rows.agg(total(F.lit(True)).alias("cases"), total(F.col("listed")).alias("covered"), hits.alias("hits"))
        part = sums.select(F.lit(model).alias("model"), "cases", "covered", F.posexplode("hits").alias("i", "hits"))
        out = part if out is None else out.unionByName(part)
    rate = F.try_divide(F.col("hits").cast("double"), F.col("cases"))
    return out.select("model", (F.col("i") + 1).alias("cutoff"), "cases", "covered", "hits", rate.alias("hit_rate"))


# SQL statement of the same evaluation, over a view ``play_events``.
NEXT_SONG_EVALUATION_SQL = LISTENING_SESSIONS_SQL.split("SELECT user_id, min(played_at)")[0] + """
, st AS (SELECT user_id, session, min(played_at) AS start FROM s GROUP BY 1, 2),
c AS (SELECT * FROM (SELECT user_id, session, song_id,
        lead(song_id) OVER (PARTITION BY user_id, session ORDER BY played_at, event_id) AS next_id FROM s WHERE song_id IS NOT NULL)
      JOIN st USING (user_id, session) WHERE next_id <> song_id),
tr AS (SELECT * FROM c WHERE start < (SELECT max(start) FROM st) - INTERVAL 14 DAYS),
te AS (SELECT * FROM c WHERE start >= (SELECT max(start) FROM st) - INTERVAL 14 DAYS),
f AS (SELECT song_id, next_id, row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, next_id) AS rank FROM tr GROUP BY 1, 2),
p AS (SELECT next_id, row_number() OVER (ORDER BY count(*) DESC, next_id) AS rank FROM tr GROUP BY 1),
r AS (SELECT 'follow' AS model, f.rank, te.song_id IN (SELECT song_id FROM tr) AS listed
      FROM te LEFT JOIN f ON f.song_id = te.song_id AND f.next_id = te.next_id
      UNION ALL SELECT 'popular', p.rank, EXISTS (FROM p) FROM te LEFT JOIN p ON p.next_id = te.next_id)
SELECT model, CAST(cutoff AS INTEGER) AS cutoff, count(r.listed) AS cases, count(*) FILTER (listed) AS covered,
       count(*) FILTER (rank <= cutoff) AS hits, count(*) FILTER (rank <= cutoff) / NULLIF(count(r.listed), 0) AS hit_rate
FROM (VALUES ('follow'), ('popular')) m(model) CROSS JOIN range(1, 11) k(cutoff) LEFT JOIN r USING (model) GROUP BY 1, 2
"""
