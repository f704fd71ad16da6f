"""Sampling users, splitting the log, and halving held-out histories.

The held-out protocol: choose test users, keep their rows apart, number each
test user's distinct songs in a seeded pseudo-random order, and cut the
numbered history into a predictor half (seeds) and a half to predict
(targets).  Models are built on everyone else's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_DIGITS = 3  # leading hex digits of the order hash used to spread long histories


def _seeded_hash(seed: int, *cols: str):
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c) for c in cols]))


def sample_users(
    taste: DataFrame, fraction: float = 0.001, max_users: int = 1000, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of the distinct non-NULL users, at most ``max_users``, lower-cased.

    Each user is kept independently when the first 8 hex digits of
    ``md5(seed:user_id)`` fall below ``fraction * 2^32``: a Bernoulli sample
    that is the same for the same seed on any cluster.  When more than
    ``max_users`` are chosen the ones with the smallest hashes stay; the
    ordered limit keeps at most ``max_users`` rows per task.
    """
    users = taste.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    h = _seeded_hash(seed, "user_id")
    chosen = users.withColumn("h", h)
    if fraction < 1:
        cut = int(fraction * 2**32)
        chosen = chosen.where(F.conv(F.substring("h", 1, 8), 16, 10).cast("bigint") < F.lit(cut))
    chosen = chosen.orderBy("h", "user_id").limit(max_users)
    return chosen.select(F.lower("user_id").alias("user_id")).distinct()


def holdout_interactions(taste: DataFrame, panel: DataFrame) -> DataFrame:
    """Every row whose ``user_id`` equals a panel id exactly; repeated panel ids add nothing."""
    return taste.join(panel.select("user_id"), "user_id", "left_semi").select(*taste.columns)


def training_anti_join(taste: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows whose user has no exact match in the panel; rows without a user stay."""
    return taste.join(panel.select("user_id"), "user_id", "left_anti").select(*taste.columns)


def training_not_in(taste: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows kept by ``user_id NOT IN (panel)`` under three-valued logic.

    Written as an equi anti join plus two scalar flags instead of a
    null-aware anti join, which Spark can only run as a broadcast or a
    nested-loop join: a NULL user fails the test unless the panel is empty,
    and a NULL in the panel makes every test fail.
    """
    panel_size = panel.agg(F.count(F.lit(1))).scalar()
    panel_has_null = panel.agg(F.max(F.col("user_id").isNull().cast("int"))).scalar()
    kept = training_anti_join(taste, panel.where(F.col("user_id").isNotNull()))
    passes = (panel_size == 0) | (
        F.col("user_id").isNotNull() & (F.coalesce(panel_has_null, F.lit(0)) == 0)
    )
    return kept.where(passes).select(*taste.columns)


def split_sides(taste: DataFrame, test_users: DataFrame, lowercase_ids: bool = False) -> DataFrame:
    """Every row tagged ``side`` = 'test' when its user is a test user, else 'train'.

    With ``lowercase_ids`` user ids are lower-cased first, so every spelling
    of a test user lands on the test side.
    """
    rows = taste
    if lowercase_ids:
        rows = rows.withColumn("user_id", F.lower("user_id"))
    marks = test_users.select("user_id").distinct().withColumn("is_test", F.lit(True))
    tagged = rows.join(marks, "user_id", "left")
    side = F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train"))
    return tagged.select(side.alias("side"), "user_id", "song_id", "play_count")


def lowercase_split(taste: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel/training sides after lower-casing every user id."""
    return split_sides(taste, panel, lowercase_ids=True)


def train_test_split(
    taste: DataFrame, fraction: float = 0.001, max_users: int = 1000, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(sampled users, tagged rows): rows of sampled users are 'test', others 'train'.

    Rows without a user are on neither side.  Ids are compared exactly, so an
    upper-case spelling of a sampled (lower-cased) id stays in training.
    """
    users = sample_users(taste, fraction, max_users, seed)
    tagged = split_sides(taste.where(F.col("user_id").isNotNull()), users)
    return users, tagged


def number_history(rows: DataFrame, seed: int = 42, order_by: str | None = None) -> DataFrame:
    """Number each user's distinct songs ``1..n_items`` in a seeded hash order.

    Repeated (user, song) rows are merged first (play counts summed).  The
    order is ``md5(seed:user:song)`` then the song id, so the numbering is the
    same on every run and under any partitioning.  A history is not numbered
    in one task: songs are bucketed by the leading hex digits of their hash,
    each bucket is numbered on its own, and the bucket offsets come from a
    running sum over the per-bucket counts (at most 4,096 rows per user).
    ``order_by`` names a column of the merged rows (``song_id`` or
    ``play_count``) to number by instead, ties broken by song id; that
    order is numbered per user in one window.
    """
    merged = (
        rows.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.sum("play_count").cast("int").alias("play_count"))
    )
    if order_by is None:
        merged = merged.withColumn("h", _seeded_hash(seed, "user_id", "song_id")).withColumn(
            "bucket", F.substring("h", 1, HASH_BUCKET_DIGITS)
        )
    else:
        merged = merged.withColumn("h", F.col(order_by)).withColumn("bucket", F.lit(""))
    sizes = merged.groupBy("user_id", "bucket").agg(F.count(F.lit(1)).alias("bucket_size"))
    running = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("user_id")
    offsets = sizes.select(
        "user_id",
        "bucket",
        F.coalesce(F.sum("bucket_size").over(running), F.lit(0)).alias("offset"),
        F.sum("bucket_size").over(whole).alias("n_items"),
    )
    within = Window.partitionBy("user_id", "bucket").orderBy("h", "song_id")
    numbered = merged.withColumn("pos", F.row_number().over(within)).join(
        offsets, ["user_id", "bucket"]
    )
    return numbered.select(
        "user_id",
        F.col("n_items").cast("bigint").alias("n_items"),
        "song_id",
        "play_count",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("rank"),
    )


def seed_half(numbered: DataFrame, ratio: float = 0.5) -> DataFrame:
    """The predictor half: ``rank <= n_items * ratio`` (``floor(n / 2)`` songs at 0.5)."""
    return numbered.where(F.col("rank") <= F.col("n_items") * F.lit(ratio))


def target_half(numbered: DataFrame, ratio: float = 0.5) -> DataFrame:
    """The half to predict: ``rank > n_items * ratio`` (``ceil(n / 2)`` songs at 0.5)."""
    return numbered.where(F.col("rank") > F.col("n_items") * F.lit(ratio))


# SQL statements of the exact splits, over views ``taste`` and ``test_panel``.
HOLDOUT_INTERACTIONS_SQL = """
SELECT user_id, song_id, play_count FROM taste
WHERE user_id IN (SELECT user_id FROM test_panel)
"""
TRAINING_NOT_IN_SQL = """
SELECT user_id, song_id, play_count FROM taste
WHERE user_id NOT IN (SELECT user_id FROM test_panel)
"""
TRAINING_ANTI_JOIN_SQL = """
SELECT t.user_id, t.song_id, t.play_count FROM taste t
LEFT JOIN (SELECT DISTINCT user_id FROM test_panel) p ON t.user_id = p.user_id
WHERE p.user_id IS NULL
"""
LOWERCASE_SPLIT_SQL = """
SELECT CASE WHEN lower(t.user_id) IN (SELECT user_id FROM test_panel) THEN 'test' ELSE 'train' END AS side,
       lower(t.user_id) AS user_id, t.song_id, t.play_count
FROM taste t
"""
NUMBER_HISTORY_SQL = """
WITH h AS (
  SELECT user_id, song_id, CAST(sum(play_count) AS INTEGER) AS play_count FROM taste
  WHERE user_id IN (SELECT user_id FROM test_panel) AND song_id IS NOT NULL
  GROUP BY user_id, song_id)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n_items, song_id, play_count,
       row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || song_id), song_id) AS rank
FROM h
"""
SEED_HALF_SQL = "SELECT * FROM (" + NUMBER_HISTORY_SQL + ") WHERE rank * 2 <= n_items"
TARGET_HALF_SQL = "SELECT * FROM (" + NUMBER_HISTORY_SQL + ") WHERE rank * 2 > n_items"
