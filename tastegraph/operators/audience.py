"""Audiences from stored listener summaries: weekly reach, returning and new listeners of artists.

A summary is a theta sketch: the smallest hash values of the listeners' ids.
Summaries of any songs and weeks can be united, intersected and subtracted, so
a question about a combination of them never reads the play log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.operators.catalog import catalog_song_entries
from tastegraph.operators.events import dedup_events, play_day

#: Base-2 logarithm of the hash values a summary holds at most: 8,192, for a standard error of about 1.1%.
SUMMARY_SIZE = 13


def weekly_summaries(events: DataFrame) -> DataFrame:
    """``song_id, week, listeners``: a summary of each song's listeners per week, named by its Monday (UTC)."""
    known = dedup_events(events).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    week = F.next_day(F.date_sub(play_day(), 7), "Mon")
    return known.groupBy("song_id", week.alias("week")).agg(F.theta_sketch_agg("user_id", SUMMARY_SIZE).alias("listeners"))


def audience_overlap(summaries: DataFrame, songs: DataFrame) -> DataFrame:
    """Per artist and week, estimates of listeners, of returning and new ones, and of the reach so far.

    ``summaries`` comes from :func:`weekly_summaries`; songs without a catalog
    entry are left out.  An artist's weeks are united in order, one row each.
    """
    artists = catalog_song_entries(songs).select("song_id", "artist_id")
    weeks = summaries.join(artists, "song_id").groupBy("artist_id", "week").agg(
        F.theta_union_agg("listeners", SUMMARY_SIZE).alias("now")
    )
    by_week = Window.partitionBy("artist_id").orderBy("week")
    so_far = weeks.withColumn("reached", F.theta_union_agg("now", SUMMARY_SIZE).over(by_week.rowsBetween(Window.unboundedPreceding, 0)))
    known = so_far.withColumn("earlier", F.lag("reached").over(by_week))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    returning = F.when(F.col("earlier").isNull(), 0.0).otherwise(size(F.theta_intersection("now", "earlier")))
    new = F.when(F.col("earlier").isNull(), size("now")).otherwise(size(F.theta_difference("now", "earlier")))
    return known.select(
        "artist_id",
        "week",
        size("now").alias("listeners_est"),
        returning.alias("returning_est"),
        new.alias("new_est"),
        size("reached").alias("reach_est"),
    )
