"""Batch operations on the raw play-event stream.

Events may be delivered more than once; an event is one ``event_id`` and its
earliest-received copy stands for it.  Deduplication is a grouped ``min``
over a struct led by ``received_at``, combined in every map task, so a
heavily redelivered event never gathers its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.ranking import top_k
from tastegraph.operators.pairs import cooccurrence_users
from tastegraph.schemas import PLAY_EVENTS

EVENT_FIELDS = PLAY_EVENTS.fieldNames()


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``received_at``."""
    rest = [c for c in EVENT_FIELDS if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_e")
    return (
        events.groupBy("event_id")
        .agg(first)
        .select("event_id", *[F.col(f"_e.{c}").alias(c) for c in ["received_at", *rest]])
        .select(*EVENT_FIELDS)
    )


MICROS_PER_DAY = 86_400_000_000


def play_day(col: str = "played_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_triplets(events: DataFrame) -> DataFrame:
    """Plays per (UTC play day, user, song) over deduplicated events with both ids."""
    return (
        dedup_events(events)
        .where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy(play_day().alias("day"), "user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def daily_trending(events: DataFrame, k: int = 10) -> DataFrame:
    """Per play day, the ``k`` songs with the most distinct listeners, with their plays."""
    per_listener = (
        dedup_events(events)
        .where(F.col("song_id").isNotNull())
        .groupBy(play_day().alias("day"), "song_id", "user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    per_song = per_listener.groupBy("day", "song_id").agg(
        F.count("user_id").alias("listeners"), F.sum("plays").alias("plays")
    )
    ranked = top_k(per_song, ["day"], [F.desc("listeners"), F.desc("plays"), F.asc("song_id")], k)
    return ranked.select("day", "song_id", "listeners", "plays", "rank")


def session_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every play of a known user with its ``session``, numbered per user.

    A new session starts after more than ``gap_minutes`` of silence.

    A user's plays are never ordered in one task.  They are split by play
    day; each (user, day) is ordered on its own, and the first play of a
    day looks back to the last play of the user's previous active day, read
    from a per-day summary (one row per user and day).  Session numbers are
    running counts of session starts: within the day, plus the starts of
    all earlier days from the same summary.  Events at the same instant
    share a session.
    """
    plays = (
        dedup_events(events)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "song_id", "played_at", "event_id", play_day().alias("day"))
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("played_at", "event_id")
    days = plays.groupBy("user_id", "day").agg(F.max("played_at").alias("last_play"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", F.lag("last_play").over(by_day).alias("prev_day_last"))
    prev = F.coalesce(F.lag("played_at").over(in_day), F.col("prev_day_last"))
    gap = F.col("played_at").cast("double") - prev.cast("double")
    flagged = plays.join(days, ["user_id", "day"]).withColumn(
        "starts", F.when(prev.isNull() | (gap > gap_minutes * 60), 1).otherwise(0)
    )
    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("day_session", F.sum("starts").over(running))
    day_starts = flagged.groupBy("user_id", "day").agg(F.sum("starts").alias("n_starts"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_starts.select(
        "user_id", "day", F.coalesce(F.sum("n_starts").over(earlier), F.lit(0)).alias("offset")
    )
    return flagged.join(offsets, ["user_id", "day"]).select(
        "user_id", (F.col("offset") + F.col("day_session")).alias("session"), "song_id", "played_at", "event_id"
    )


def session_songs(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user, session number and song (NULL included): first and last play, number of plays.

    Sessions are those of :func:`session_events`; ``place`` orders a session's
    songs by their first plays.
    """
    return session_events(events, gap_minutes).groupBy("user_id", "session", "song_id").agg(
        F.min("played_at").alias("first"),
        F.max("played_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("played_at", "event_id")).alias("place"),
    )


def listening_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Start, end, plays and distinct songs of every session of :func:`session_songs`."""
    return session_songs(events, gap_minutes).groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("n_plays"),
        F.count("song_id").alias("n_songs"),
    ).drop("session")


def session_cooccurrence(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Ordered song pairs with the number of listening sessions in which both were played.

    Every session takes the place of a user in the pair count, which splits
    the songs of a very long session into blocks.
    """
    session = F.concat_ws(":", "session", "user_id").alias("user_id")
    baskets = session_songs(events, gap_minutes).select(session, "song_id", F.lit(1).alias("play_count"))
    return cooccurrence_users(baskets)



# SQL statements of the exact event results, over a view ``play_events``.
UNIQUE_EVENTS_SQL = """
SELECT event_id, user_id, song_id, played_at, received_at, ms_played, client FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_no FROM play_events)
WHERE copy_no = 1
"""
STREAM_PLAY_TRIPLETS_SQL = """
SELECT user_id, song_id, count(*) AS play_count FROM (""" + UNIQUE_EVENTS_SQL + """)
WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
"""
DAILY_PARTITIONED_TRIPLETS_SQL = """
SELECT CAST(timezone('UTC', played_at) AS DATE) AS day, user_id, song_id, count(*) AS plays
FROM (""" + UNIQUE_EVENTS_SQL + """)
WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2, 3
"""
LATE_EVENT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT event_id, user_id, song_id, played_at, received_at,
         CASE WHEN song_id IS NULL THEN 'no_song' WHEN user_id IS NULL THEN 'no_user'
              WHEN received_at < played_at THEN 'skew'
              WHEN received_at - played_at > INTERVAL 24 HOURS THEN 'late' END AS reason
  FROM play_events) WHERE reason IS NOT NULL
"""
HOURLY_SONG_PLAYS_SQL = """
SELECT date_trunc('hour', played_at) AS window_start, song_id, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (""" + UNIQUE_EVENTS_SQL + """)
WHERE song_id IS NOT NULL AND received_at <= date_trunc('hour', played_at) + INTERVAL 3 HOURS
GROUP BY 1, 2
"""
INCREMENTAL_PAIR_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT user_id, song_id FROM play_events WHERE user_id IS NOT NULL AND song_id IS NOT NULL)
SELECT x.song_id AS driver_id, y.song_id AS also_id, count(*) AS co_count
FROM l x JOIN l y ON x.user_id = y.user_id AND x.song_id <> y.song_id GROUP BY 1, 2
"""
LISTENING_SESSIONS_SQL = """
WITH e AS (SELECT * FROM (""" + UNIQUE_EVENTS_SQL + """) WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, event_id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR played_at - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY played_at, event_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*) AS n_plays, count(DISTINCT song_id) AS n_songs
FROM s GROUP BY user_id, session
"""
SESSION_COOCCURRENCE_SQL = LISTENING_SESSIONS_SQL.split("SELECT user_id, min(played_at)")[0] + """
, d AS (SELECT DISTINCT user_id, session, song_id FROM s WHERE song_id IS NOT NULL)
SELECT x.song_id AS driver_id, y.song_id AS also_id, count(*) AS co_count
FROM d x JOIN d y ON x.user_id = y.user_id AND x.session = y.session AND x.song_id <> y.song_id
GROUP BY 1, 2
"""
DAILY_TRENDING_SONGS_SQL = """
WITH g AS (SELECT CAST(timezone('UTC', played_at) AS DATE) AS day, song_id,
                  count(DISTINCT user_id) AS listeners, count(*) AS plays
           FROM (""" + UNIQUE_EVENTS_SQL + """) WHERE song_id IS NOT NULL GROUP BY 1, 2)
SELECT day, song_id, listeners, plays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY listeners DESC, plays DESC, song_id) AS rank FROM g)
WHERE rank <= 10
"""
STREAM_TASTE_UPSERT_SQL = """
WITH base AS (SELECT user_id, song_id, CAST(sum(play_count) AS BIGINT) AS b FROM taste
              WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2),
new AS (""" + STREAM_PLAY_TRIPLETS_SQL + """)
SELECT coalesce(base.user_id, new.user_id) AS user_id, coalesce(base.song_id, new.song_id) AS song_id,
       CASE WHEN new.play_count IS NULL THEN base.b ELSE coalesce(base.b, 0) + new.play_count END AS play_count
FROM base FULL JOIN new ON base.user_id = new.user_id AND base.song_id = new.song_id
"""
