"""Held-out evaluation: flag recommendations that the hidden half contains.

Each test user's seed songs are expanded into a model's lists (one row per
user, seed and recommendation), and a recommendation is a hit when the same
user's target half holds it.  The summaries count predictions and hits at
every rank cut-off; they are computed from per-rank and per-first-hit counts
(at most ``k`` rows each), so no evaluation row is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ["cutoff", "predictions", "hits", "precision", "recall", "user_hit_rate"]


def _flag_targets(rows: DataFrame, targets: DataFrame, item_col: str) -> DataFrame:
    marks = targets.select(
        "user_id", F.col("song_id").alias(item_col), F.lit(1).cast("bigint").alias("_hit")
    ).distinct()
    flagged = rows.join(marks, ["user_id", item_col], "left")
    return flagged.withColumn("predicted_song", F.coalesce("_hit", F.lit(0).cast("bigint"))).drop(
        "_hit"
    )


def evaluate_model(
    model: DataFrame, seeds: DataFrame, targets: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """One row per (user, seed, recommendation) with its scores, rank and hit flag.

    ``model`` has ``driver_id, also_id, <score_cols>, rank``.  A seed with no
    list gives no rows; an item suggested by two seeds appears twice; seeds
    the user already has are not removed.
    """
    expanded = seeds.select("user_id", F.col("song_id").alias("item_id")).join(
        model.withColumnRenamed("driver_id", "item_id"), "item_id"
    )
    flagged = _flag_targets(expanded, targets, "also_id")
    return flagged.select("user_id", "item_id", "also_id", *score_cols, "rank", "predicted_song")


def evaluate_popularity(popular: DataFrame, seeds: DataFrame, targets: DataFrame) -> DataFrame:
    """Every test user with a seed receives the popularity list, flagged against their targets.

    The list has ``k`` rows, a proven bound, so it travels to every task as
    one array value and is expanded next to each user.
    """
    users = seeds.select("user_id").distinct()
    listed = popular.agg(F.collect_list(F.struct("song_id", "rank"))).scalar()
    rows = users.select("user_id", F.inline(listed))
    flagged = _flag_targets(rows, targets, "song_id")
    return flagged.select("user_id", "song_id", "rank", "predicted_song")


def _cumulative(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Running sum of ``value`` by ``rank`` over the cut-offs ``1..k`` (k rows)."""
    spark = counts.sparkSession
    cutoffs = spark.range(1, k + 1).select(F.col("id").cast("int").alias("cutoff"))
    joined = cutoffs.join(counts, cutoffs.cutoff == counts["rank"], "left").select(
        "cutoff", F.coalesce(F.col(value), F.lit(0)).alias(value)
    )
    running = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("cutoff", F.sum(value).over(running).cast("bigint").alias(value))


def hit_metrics(
    evaluation: DataFrame, targets: DataFrame, model: str | None = None, k: int = 10,
    item_col: str = "also_id",
) -> DataFrame:
    """Predictions, hits, precision, recall and user hit rate at cut-offs ``1..k``.

    ``recall`` counts distinct (user, item) hits over all target rows and
    ``user_hit_rate`` users with a hit over the users of the target half.
    Distinct hits are counted at the first rank they occur, so each cut-off
    is a running sum over at most ``k`` per-rank counts.
    """
    ev = evaluation.where(F.col("rank") <= k)
    per_rank = ev.groupBy("rank").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.sum((F.col("predicted_song") > 0).cast("bigint")).alias("hits"),
    )
    hits = ev.where(F.col("predicted_song") > 0)
    first_pair = (
        hits.groupBy("user_id", item_col).agg(F.min("rank").alias("rank"))
        .groupBy("rank").agg(F.count(F.lit(1)).alias("pair_hits"))
    )
    first_user = (
        hits.groupBy("user_id").agg(F.min("rank").alias("rank"))
        .groupBy("rank").agg(F.count(F.lit(1)).alias("user_hits"))
    )
    n_targets = targets.agg(F.count(F.lit(1))).scalar()
    n_users = targets.agg(F.count_distinct("user_id")).scalar()
    out = (
        _cumulative(per_rank, "predictions", k)
        .join(_cumulative(per_rank, "hits", k), "cutoff")
        .join(_cumulative(first_pair, "pair_hits", k), "cutoff")
        .join(_cumulative(first_user, "user_hits", k), "cutoff")
        .withColumn("n_targets", n_targets)
        .withColumn("n_users", n_users)
    )
    cols = [
        F.col("cutoff"),
        F.col("predictions"),
        F.col("hits"),
        F.try_divide(F.col("hits").cast("double"), F.col("predictions")).alias("precision"),
        F.try_divide(F.col("pair_hits").cast("double"), F.col("n_targets")).alias("recall"),
        F.try_divide(F.col("user_hits").cast("double"), F.col("n_users")).alias("user_hit_rate"),
    ]
    if model is not None:
        cols = [F.lit(model).alias("model")] + cols
    return out.select(*cols)


def distinct_recommended(evaluation: DataFrame, k: int = 10, item_col: str = "also_id") -> DataFrame:
    """Per cut-off, the distinct recommended items among rows with ``rank <= cutoff``."""
    first = (
        evaluation.where(F.col("rank") <= k)
        .groupBy(item_col).agg(F.min("rank").alias("rank"))
        .groupBy("rank").agg(F.count(F.lit(1)).alias("distinct_also"))
    )
    return _cumulative(first, "distinct_also", k)


def compare_models(
    evaluations: Mapping[str, DataFrame], targets: DataFrame, k: int = 10
) -> DataFrame:
    """Hit metrics of several models on one split, plus ``distinct_also`` per cut-off."""
    parts = []
    for name, ev in evaluations.items():
        parts.append(
            hit_metrics(ev, targets, name, k).join(distinct_recommended(ev, k), "cutoff")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", *METRIC_COLUMNS, "distinct_also")


# SQL statements of the evaluation on the seeded split, over ``taste`` and ``test_panel``.
_SPLIT = """
training AS (SELECT * FROM taste WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM test_panel)),
history AS (
  SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS n_items,
         row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || song_id), song_id) AS rank
  FROM (SELECT DISTINCT user_id, song_id FROM taste
        WHERE user_id IN (SELECT user_id FROM test_panel) AND song_id IS NOT NULL)),
seeds AS (SELECT user_id, song_id FROM history WHERE rank * 2 <= n_items),
targets AS (SELECT user_id, song_id FROM history WHERE rank * 2 > n_items)
"""
_CF_EVALUATION = """
pairs AS (SELECT x.song_id AS driver_id, y.song_id AS also_id, count(y.play_count) AS co_count
          FROM training x JOIN training y ON x.user_id = y.user_id
          WHERE x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(y.play_count) >= 1),
model AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY co_count DESC, also_id) AS rank
                         FROM pairs) WHERE rank <= 10),
ev AS (SELECT s.user_id, s.song_id AS item_id, m.also_id, m.co_count, CAST(m.rank AS INTEGER) AS rank,
              CAST(CASE WHEN t.song_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS predicted_song
       FROM seeds s JOIN model m ON s.song_id = m.driver_id
       LEFT JOIN targets t ON t.user_id = s.user_id AND t.song_id = m.also_id)
"""
_POPULAR = """
popular AS (SELECT song_id, n_listeners, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n_listeners DESC, song_id) AS rank FROM (
    SELECT song_id, count(DISTINCT user_id) AS n_listeners FROM training
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1)) WHERE rank <= 10)
"""
EVALUATE_CF_SQL = "WITH " + _SPLIT + "," + _CF_EVALUATION + "SELECT * FROM ev"
POPULARITY_TOP10_SQL = "WITH " + _SPLIT + "," + _POPULAR + "SELECT * FROM popular"
EVALUATE_POPULARITY_SQL = "WITH " + _SPLIT + "," + _POPULAR + """
SELECT u.user_id, p.song_id, p.rank,
       CAST(CASE WHEN t.song_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS predicted_song
FROM (SELECT DISTINCT user_id FROM seeds) u CROSS JOIN popular p
LEFT JOIN targets t ON t.user_id = u.user_id AND t.song_id = p.song_id
"""
HIT_METRICS_SQL = "WITH " + _SPLIT + "," + _CF_EVALUATION + """,
cut(cutoff) AS (SELECT * FROM range(1, 11))
SELECT 'cf' AS model, CAST(c.cutoff AS INTEGER) AS cutoff,
       (SELECT count(*) FROM ev WHERE rank <= c.cutoff) AS predictions,
       (SELECT count(*) FROM ev WHERE rank <= c.cutoff AND predicted_song > 0) AS hits,
       (SELECT count(*) FILTER (WHERE predicted_song > 0) / NULLIF(count(*), 0) FROM ev WHERE rank <= c.cutoff) AS precision,
       (SELECT count(DISTINCT (user_id, also_id)) FROM ev WHERE rank <= c.cutoff AND predicted_song > 0)
         / (SELECT count(*) FROM targets) AS recall,
       (SELECT count(DISTINCT user_id) FROM ev WHERE rank <= c.cutoff AND predicted_song > 0)
         / (SELECT count(DISTINCT user_id) FROM targets) AS user_hit_rate
FROM cut c
"""
_NB_EVALUATION = """
c AS (SELECT x.song_id AS driver_id, y.song_id AS also_id, count(y.play_count) AS co_count
      FROM training x JOIN training y ON x.user_id = y.user_id
      WHERE x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(y.play_count) >= 1),
r AS (SELECT song_id, count(play_count) AS n_rows FROM training GROUP BY 1),
n AS (SELECT song_id, count(DISTINCT user_id) AS n_listeners FROM training GROUP BY 1),
u AS (SELECT count(DISTINCT user_id) AS n_users FROM training),
scores AS (SELECT c.driver_id, c.also_id, c.co_count,
                  (c.co_count / n.n_listeners) / NULLIF((u.n_users - c.co_count) / u.n_users, 0) AS adjust_p
           FROM c JOIN r ON c.driver_id = r.song_id JOIN n ON c.also_id = n.song_id CROSS JOIN u
           WHERE c.co_count * 10 > r.n_rows),
model AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                           ORDER BY adjust_p DESC NULLS LAST, co_count DESC, also_id) AS rank FROM scores)
          WHERE rank <= 10)
"""
EVALUATE_NB_SQL = "WITH " + _SPLIT + "," + _NB_EVALUATION + """
SELECT s.user_id, s.song_id AS item_id, m.also_id, m.co_count, m.adjust_p, CAST(m.rank AS INTEGER) AS rank,
       CAST(CASE WHEN t.song_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS predicted_song
FROM seeds s JOIN model m ON s.song_id = m.driver_id
LEFT JOIN targets t ON t.user_id = s.user_id AND t.song_id = m.also_id
"""
_AR_EVALUATION = """
b AS (SELECT DISTINCT user_id, song_id FROM training WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
nb AS (SELECT count(DISTINCT user_id) AS n FROM b),
ns AS (SELECT song_id, count(*) AS k FROM b GROUP BY 1),
c AS (SELECT x.song_id AS a, y.song_id AS b, count(*) AS c
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.song_id <> y.song_id GROUP BY 1, 2),
rules AS (SELECT c.a AS driver_id, c.b AS also_id, c.c / na.k AS confidence
          FROM c JOIN ns na ON c.a = na.song_id CROSS JOIN nb
          WHERE c.c * 100000 >= nb.n AND c.c * 5 >= na.k),
model AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                           ORDER BY confidence DESC NULLS LAST, also_id) AS rank FROM rules)
          WHERE rank <= 10)
"""
EVALUATE_CF_THRESHOLDED_SQL = EVALUATE_NB_SQL.replace(
    "ORDER BY adjust_p DESC NULLS LAST, co_count DESC, also_id", "ORDER BY co_count DESC, also_id"
)
EVALUATE_AR_SQL = "WITH " + _SPLIT + "," + _AR_EVALUATION + """
SELECT s.user_id, s.song_id AS item_id, m.also_id, m.confidence, CAST(m.rank AS INTEGER) AS rank,
       CAST(CASE WHEN t.song_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS predicted_song
FROM seeds s JOIN model m ON s.song_id = m.driver_id
LEFT JOIN targets t ON t.user_id = s.user_id AND t.song_id = m.also_id
"""
EVALUATE_AR_IMPORTED_SQL = EVALUATE_AR_SQL.replace(
    _AR_EVALUATION,
    """
model AS (SELECT * FROM (SELECT prerule AS driver_id, postrule AS also_id, confidence,
                                row_number() OVER (PARTITION BY prerule ORDER BY confidence DESC NULLS LAST, postrule) AS rank
                         FROM rule_imports)
          WHERE rank <= 10)
""",
)
