"""Recommendations between recordings, on listening rows and a catalog cleaned of repeated spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.text import normal_form, without_outer_space
from tastegraph.operators import models
from tastegraph.operators.catalog import catalog_song_entries
from tastegraph.sources.stage import StageStore


def _trimmed(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with outer white space cut from ``columns``, without rows where one is NULL or blank."""
    return df.withColumns({c: F.nullif(without_outer_space(c), F.lit("")) for c in columns}).dropna(subset=list(columns))


def recording_map(songs: DataFrame) -> DataFrame:
    """``song_id, recording_id`` of every catalog song that shares its title and artist with a smaller song id.

    Title and artist are compared in normal form; where one is missing or
    blank, a song is a recording by itself.
    """
    entries = catalog_song_entries(_trimmed(songs, "song_id"))
    keys = entries.select("song_id", normal_form("title").alias("title"), normal_form("artist_name").alias("artist"))
    keys = keys.where((F.col("title") != "") & (F.col("artist") != ""))
    firsts = keys.groupBy("title", "artist").agg(F.min("song_id").alias("recording_id"))
    return keys.join(firsts, ["title", "artist"]).where(F.col("song_id") != F.col("recording_id")).select("song_id", "recording_id")


def recording_top_k(taste: DataFrame, songs: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """Per recording, the ``k`` others with the most shared listeners.

    User ids are lower-cased, so spellings of one listener count once.
    """
    cleaned = _trimmed(taste, "user_id", "song_id").withColumn("user_id", F.lower("user_id"))
    cleaned = store.save(cleaned.select("user_id", "song_id").distinct(), "cleaned_taste")
    recordings = store.save(recording_map(songs), "recordings")
    played = cleaned.join(recordings, "song_id", "left").select(
        "user_id", F.coalesce("recording_id", "song_id").alias("song_id"), F.lit(1).alias("play_count")
    )
    return models.cf_lists(played, k, "n_users")
