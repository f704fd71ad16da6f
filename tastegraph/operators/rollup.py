"""Plays and distinct listeners by day, client and artist, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.text import without_outer_space
from tastegraph.operators.catalog import catalog_song_entries
from tastegraph.operators.events import UNIQUE_EVENTS_SQL, dedup_events, play_day
from tastegraph.sources.stage import StageStore

DIMENSIONS = ("day", "client", "artist_id")
#: Each grouping is built from a finer one, down to the grand total.
FINER = {
    ("day", "client"): DIMENSIONS,
    ("day", "artist_id"): DIMENSIONS,
    ("client", "artist_id"): DIMENSIONS,
    ("day",): ("day", "client"),
    ("client",): ("day", "client"),
    ("artist_id",): ("client", "artist_id"),
    (): ("client",),
}


def plays_rollup(events: DataFrame, songs: DataFrame, store: StageStore) -> DataFrame:
    """One row per group of every subset of day, client and artist.

    ``by_day, by_client, by_artist`` tell which columns the row groups by.
    Distinct listeners don't add up, so every grouping keeps one row per
    listener until it is counted; the events themselves are read once, for the
    finest one, and each coarser grouping only merges rows of a finer one.
    """
    client = F.lower(without_outer_space("client"))
    plays = dedup_events(events).groupBy(play_day().alias("day"), client.alias("client"), "song_id", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    named = plays.join(catalog_song_entries(songs).select("song_id", "artist_id"), "song_id", "left")
    merged = lambda rows, by: rows.groupBy(*by, "user_id").agg(F.sum("plays").alias("plays"))
    levels = {DIMENSIONS: store.save(merged(named, DIMENSIONS), "plays_by_day_client_artist")}
    for by, finer in FINER.items():
        rows = merged(levels[finer], by)
        levels[by] = store.save(rows, "plays_by_" + "_".join(by)) if by in FINER.values() else rows
    parts = []
    for by, rows in levels.items():
        counted = rows.groupBy(*by).agg(F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"), F.count("user_id").alias("listeners"))
        marks = [F.lit(d in by).alias(f"by_{d.removesuffix('_id')}") for d in DIMENSIONS]
        values = [F.col(d) if d in by else F.lit(None).cast("date" if d == "day" else "string").alias(d) for d in DIMENSIONS]
        parts.append(counted.select(*marks, *values, "plays", "listeners"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# SQL statement of the whole cube, over ``play_events`` and ``songs``.
PLAYS_ROLLUP_SQL = """
WITH a AS (SELECT song_id, arg_min(artist_id, track_id) AS artist_id FROM songs GROUP BY 1),
e AS (SELECT CAST(timezone('UTC', played_at) AS DATE) AS day, lower(regexp_replace(client, '^\\s+|\\s+$', '', 'g')) AS client, artist_id, user_id
      FROM (""" + UNIQUE_EVENTS_SQL + """) u LEFT JOIN a ON u.song_id = a.song_id)
SELECT grouping(day) = 0 AS by_day, grouping(client) = 0 AS by_client, grouping(artist_id) = 0 AS by_artist,
       day, client, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM e GROUP BY CUBE (day, client, artist_id)
"""
