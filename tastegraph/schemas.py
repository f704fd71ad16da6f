"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

TASTE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("play_count", T.IntegerType()),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

PLAY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ms_played", T.IntegerType()),
        T.StructField("client", T.StringType()),
    ]
)

DELIVERY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RULES = T.StructType(
    [
        T.StructField("prerule", T.StringType()),
        T.StructField("postrule", T.StringType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
    ]
)

PANEL = T.StructType([T.StructField("user_id", T.StringType())])
