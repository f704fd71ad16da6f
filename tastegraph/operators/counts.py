"""Per-song, per-user and global counts over the listening triplets.

All of these are single aggregations: Spark combines partial counts in each
map task before the shuffle, so a song or user holding a large share of the
rows costs one small partial row per task, not one row per listen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.exact import as_fraction


def distinct_users(taste: DataFrame) -> DataFrame:
    """One row per distinct ``user_id`` value, NULL included, compared exactly."""
    return taste.select("user_id").distinct()


def total_users(taste: DataFrame) -> DataFrame:
    """One row: ``n_users``, the distinct non-NULL user ids (0 on empty input)."""
    return taste.agg(F.count_distinct("user_id").alias("n_users"))


def item_listeners(taste: DataFrame) -> DataFrame:
    """Distinct non-NULL listeners per ``song_id`` value, one row for NULL songs too."""
    return taste.groupBy(F.col("song_id").alias("item_id")).agg(
        F.count_distinct("user_id").alias("n_listeners")
    )


def driver_thresholds(taste: DataFrame, factor: float = 0.1) -> DataFrame:
    """Per song, the share of its counted rows a candidate's shared count must exceed.

    ``n_rows`` counts rows with a play count (repeated rows each time) and
    ``threshold = factor * n_rows``.  The model tests ``co_count > threshold``
    exactly, on integers (see :mod:`tastegraph.functions.exact`).
    """
    f = as_fraction(factor)
    n_rows = F.count("play_count")
    return taste.groupBy(F.col("song_id").alias("item_id")).agg(
        n_rows.alias("n_rows"),
        (n_rows.cast("double") * F.lit(f.numerator) / F.lit(f.denominator)).alias("threshold"),
    )


def song_play_stats(taste: DataFrame) -> DataFrame:
    """Per non-NULL song: rows, distinct listeners, total plays and the largest count.

    Counted per (song, user) first, so the distinct count needs no expansion
    of the input and every step combines partially before its shuffle.
    """
    per_listener = (
        taste.where(F.col("song_id").isNotNull())
        .groupBy("song_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("play_count").cast("bigint")).alias("plays"),
            F.max("play_count").alias("top"),
        )
    )
    return per_listener.groupBy("song_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("user_id").alias("n_listeners"),
        F.sum("plays").alias("total_plays"),
        F.max("top").alias("max_plays"),
    )


def user_history_stats(taste: DataFrame) -> DataFrame:
    """Per non-NULL user: distinct songs, total plays, rows and ordered pair count.

    ``n_pairs = n_songs * (n_songs - 1)`` is the number of directed pairs the
    user adds to the co-listening count, the quantity that drives its cost.
    """
    n_songs = F.count_distinct("song_id")
    return (
        taste.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            n_songs.alias("n_songs"),
            F.sum(F.col("play_count").cast("bigint")).alias("total_plays"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("n_pairs", F.col("n_songs") * (F.col("n_songs") - 1))
        .select("user_id", "n_songs", "total_plays", "n_rows", "n_pairs")
    )


# Play-count buckets of the histogram, in display order, with inclusive bounds.
PLAY_COUNT_BUCKETS = [
    ("1", 1, 1),
    ("2", 2, 2),
    ("3-5", 3, 5),
    ("6-10", 6, 10),
    ("11-100", 11, 100),
    ("101-1000", 101, 1000),
]


def play_count_histogram(taste: DataFrame) -> DataFrame:
    """Rows per play-count bucket, all nine buckets present, with their share."""
    pc = F.col("play_count")
    bucket = F.when(pc.isNull(), "null").when(pc <= 0, "<=0")
    for name, lo, hi in PLAY_COUNT_BUCKETS:
        bucket = bucket.when(pc.between(lo, hi), name)
    bucket = bucket.otherwise(">1000")
    names = ["null", "<=0"] + [b[0] for b in PLAY_COUNT_BUCKETS] + [">1000"]
    counts = taste.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = taste.sparkSession
    # The nine bucket names are a fixed nine-row table; the counts join onto it.
    all_buckets = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "bucket string, pos int")
    total = taste.agg(F.count(F.lit(1))).scalar()
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    return (
        all_buckets.join(counts, "bucket", "left")
        .orderBy("pos")
        .select(
            "bucket",
            n_rows.alias("n_rows"),
            F.try_divide(n_rows.cast("double"), total).alias("share"),
        )
    )


def taste_dedup_merge(taste: DataFrame) -> DataFrame:
    """One row per non-NULL (user, song), summing the play counts of its rows."""
    return (
        taste.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(
            F.sum(F.col("play_count").cast("bigint")).alias("play_count"),
            F.count(F.lit(1)).alias("n_source_rows"),
        )
    )


# SQL statements of the exact results above, over a view named ``taste``.
DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM taste"
TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM taste"
ITEM_LISTENERS_SQL = """
SELECT song_id AS item_id, count(DISTINCT user_id) AS n_listeners
FROM taste GROUP BY song_id
"""
DRIVER_THRESHOLDS_SQL = """
SELECT song_id AS item_id, count(play_count) AS n_rows,
       CAST(count(play_count) AS DOUBLE) / 10 AS threshold
FROM taste GROUP BY song_id
"""
SONG_PLAY_STATS_SQL = """
SELECT song_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_listeners,
       CAST(sum(play_count) AS BIGINT) AS total_plays, max(play_count) AS max_plays
FROM taste WHERE song_id IS NOT NULL GROUP BY song_id
"""
USER_HISTORY_STATS_SQL = """
SELECT user_id, count(DISTINCT song_id) AS n_songs, CAST(sum(play_count) AS BIGINT) AS total_plays,
       count(*) AS n_rows, count(DISTINCT song_id) * (count(DISTINCT song_id) - 1) AS n_pairs
FROM taste WHERE user_id IS NOT NULL GROUP BY user_id
"""
PLAY_COUNT_HISTOGRAM_SQL = """
WITH b(bucket, pos) AS (VALUES ('null', 0), ('<=0', 1), ('1', 2), ('2', 3), ('3-5', 4),
                               ('6-10', 5), ('11-100', 6), ('101-1000', 7), ('>1000', 8)),
t AS (SELECT CASE WHEN play_count IS NULL THEN 'null' WHEN play_count <= 0 THEN '<=0'
                  WHEN play_count = 1 THEN '1' WHEN play_count = 2 THEN '2'
                  WHEN play_count <= 5 THEN '3-5' WHEN play_count <= 10 THEN '6-10'
                  WHEN play_count <= 100 THEN '11-100' WHEN play_count <= 1000 THEN '101-1000'
                  ELSE '>1000' END AS bucket FROM taste),
c AS (SELECT bucket, count(*) AS n FROM t GROUP BY bucket)
SELECT b.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
       coalesce(c.n, 0) / NULLIF((SELECT count(*) FROM taste), 0) AS share
FROM b LEFT JOIN c USING (bucket)
"""
TASTE_DEDUP_MERGE_SQL = """
SELECT user_id, song_id, CAST(sum(play_count) AS BIGINT) AS play_count, count(*) AS n_source_rows
FROM taste WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
"""
