"""The three item-to-item models and their top-k lists.

* Shared listeners (CF): rank a driver song's candidates by ``co_count``.
* Conditional score (NB): keep candidates whose ``co_count`` exceeds a share
  of the driver's counted rows and rank them by
  ``adjust_p = (c / n(a)) / ((N - c) / N)``.
* Association rules (AR): one-to-one rules over per-user baskets, ranked by
  confidence.

Every model reads the candidates that :mod:`tastegraph.operators.pairs` counts
per driver song.  They are filtered or ranked where they are counted; only the
few that are left are joined back to per-song tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.exact import at_least_share, exact_ratio, greater_than_share
from tastegraph.functions.ranking import top_k
from tastegraph.operators.counts import total_users
from tastegraph.operators.pairs import (
    DEFAULT_BLOCK_SIZE,
    candidate_counts,
    named_candidates,
    user_song_counts,
)

CF_COLUMNS = ["driver_id", "also_id", "co_count", "rank"]
NB_SCORE_COLUMNS = [
    "driver_id", "also_id", "co_count", "n_listeners", "n_users", "p_y", "p_n", "adjust_p",
]
NB_COLUMNS = ["driver_id", "also_id", "co_count", "adjust_p", "rank"]
AR_COLUMNS = ["driver_id", "also_id", "confidence", "rank"]


def cf_top_k(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Per driver, the ``k`` candidates with the most shared listeners."""
    ranked = top_k(pairs, ["driver_id"], [F.desc("co_count"), F.asc("also_id")], k)
    return ranked.select(*CF_COLUMNS)


def cf_lists(taste: DataFrame, k: int = 10, count: str = "co_count") -> DataFrame:
    """:func:`cf_top_k` of all songs of ``taste``, by shared rows or, with ``count="n_users"``, by shared users."""
    return cf_lists_from_counts(*candidate_counts(taste), k, count)


def cf_lists_from_counts(counts: DataFrame, songs: DataFrame, k: int = 10, count: str = "co_count") -> DataFrame:
    """:func:`cf_lists` over counted candidates, whose songs are numbered by their ids."""
    counted = counts.where(F.col(count) >= 1)
    top = top_k(counted, ["driver"], [F.desc(count), F.asc("also")], k)
    return named_candidates(top, songs).select("driver_id", "also_id", F.col(count).alias("co_count"), "rank")


def nb_scores(
    taste: DataFrame,
    factor: float = 0.1,
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep_driver_rows: bool = False,
) -> DataFrame:
    """Conditional scores of the candidates that pass the driver's threshold.

    ``c`` is the row-pair ``co_count``; a pair is kept when
    ``c > factor * r(d)`` exactly, ``r(d)`` being the driver's rows with a play
    count.  ``p_y = c / n(a)`` uses the candidate's distinct listeners,
    ``p_n = (N - c) / N`` the distinct users of the table, and
    ``adjust_p = p_y / p_n`` is NULL when ``p_n`` is 0.  ``keep_driver_rows``
    adds ``driver_rows`` so that stricter factors can filter the result later.
    """
    counts, songs = candidate_counts(taste, block_size=block_size)
    return nb_scores_from_counts(counts, songs, taste, factor, keep_driver_rows)


def nb_scores_from_counts(
    counts: DataFrame, songs: DataFrame, taste: DataFrame, factor: float = 0.1, keep_driver_rows: bool = False
) -> DataFrame:
    """:func:`nb_scores` over counted candidates; only those that pass get the names of their songs."""
    passed = counts.where(greater_than_share("co_count", factor, "counted_rows"))
    kept = named_candidates(passed, songs).withColumnsRenamed({"counted_rows": "driver_rows", "also_listeners": "n_listeners"})
    n_users = total_users(taste).scalar()
    c = F.col("co_count").cast("double")
    p_y = c / F.col("n_listeners").cast("double")
    p_n = (F.col("n_users").cast("double") - c) / F.col("n_users").cast("double")
    return (
        kept.withColumn("n_users", n_users)
        .withColumn("p_y", p_y)
        .withColumn("p_n", p_n)
        .withColumn("adjust_p", F.try_divide(F.col("p_y"), F.col("p_n")))
        .select(*NB_SCORE_COLUMNS, *(["driver_rows"] if keep_driver_rows else []))
    )


def nb_top_k(scores: DataFrame, k: int = 10, exact_ties: bool = False) -> DataFrame:
    """Per driver, the ``k`` highest ``adjust_p``; NULL scores rank last.

    Ties go to the higher ``co_count``.  With ``exact_ties``, scores are
    compared as the fractions they are, and equal ones rank by ``also_id``.
    """
    order = [F.desc_nulls_last("adjust_p"), F.desc("co_count"), F.asc("also_id")]
    if exact_ties:
        rest = F.col("n_listeners").cast("decimal(12,0)") * (F.col("n_users") - F.col("co_count")).cast("decimal(12,0)")
        order = [F.desc_nulls_last(exact_ratio("co_count", rest)), F.asc("also_id")]
    return top_k(scores, ["driver_id"], order, k).select(*NB_COLUMNS)


def cf_top_k_thresholded(scores: DataFrame, k: int = 10) -> DataFrame:
    """Shared-listener lists over the conditional model's kept pairs, carrying ``adjust_p``."""
    ranked = top_k(scores, ["driver_id"], [F.desc("co_count"), F.asc("also_id")], k)
    return ranked.select("driver_id", "also_id", "co_count", "adjust_p", "rank")


def association_rules(
    taste: DataFrame,
    min_support: float = 0.00001,
    min_confidence: float = 0.20,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """One-to-one rules ``prerule => postrule`` over per-user song baskets.

    A basket is a user's distinct songs; ``N`` is the number of baskets,
    ``n(s)`` the baskets holding ``s`` and ``c`` those holding both songs.
    ``support = c / N``, ``confidence = c / n(prerule)`` and
    ``lift = confidence / (n(postrule) / N)``; both thresholds are inclusive
    and decided exactly.  A song whose own support is below the minimum can
    be in no kept rule, so it is removed before pairs are formed.
    """
    n_baskets = basket_count(taste)
    often = at_least_share("listeners", min_support, n_baskets)
    counts, songs = candidate_counts(taste, block_size=block_size, song_filter=often)
    return rules_from_counts(counts, songs, n_baskets, min_support, min_confidence)


def basket_count(taste: DataFrame):
    """The number of baskets (users with at least one song), as a scalar column."""
    return user_song_counts(taste).agg(F.count_distinct("user_id")).scalar()


def rule_levels(taste: DataFrame, supports: Sequence[float], confidences: Sequence[float]) -> DataFrame:
    """Every rule with the number of ascending ``supports`` and ``confidences`` that it reaches, from 1.

    Rules below the lowest of either are left out; all comparisons are exact.
    """
    n_baskets = basket_count(taste)
    often = at_least_share("listeners", supports[0], n_baskets)
    counts, songs = candidate_counts(taste, song_filter=often)
    reached = lambda shares, base: sum(at_least_share("n_users", share, base).cast("int") for share in shares)
    levels = counts.withColumn("n_baskets", n_baskets).select(
        "driver",
        "also",
        reached(supports, "n_baskets").alias("support_level"),
        reached(confidences, "listeners").alias("confidence_level"),
    )
    levels = levels.where((F.col("support_level") > 0) & (F.col("confidence_level") > 0))
    return named_candidates(levels, songs).select(
        F.col("driver_id").alias("prerule"), F.col("also_id").alias("postrule"), "support_level", "confidence_level"
    )


def rule_threshold_sweep(levels: DataFrame, supports: Sequence[float], confidences: Sequence[float]) -> DataFrame:
    """Rules, driver songs and recommended songs left at each pair of thresholds, from :func:`rule_levels`.

    Rules are first reduced to one row per song and pair of levels; only those
    rows are repeated for the lower thresholds that they reach as well.
    """
    spark = levels.sparkSession
    grid = [(i, j, float(s), float(c)) for i, s in enumerate(supports, 1) for j, c in enumerate(confidences, 1)]
    out = spark.createDataFrame(grid, "i int, j int, min_support double, min_confidence double")
    lower = lambda df: df.withColumn("i", F.explode(F.sequence(F.lit(1), "support_level"))).withColumn(
        "j", F.explode(F.sequence(F.lit(1), "confidence_level"))
    )
    per_level = levels.groupBy("support_level", "confidence_level").agg(F.count(F.lit(1)).alias("n"))
    counts = {"n_rules": lower(per_level).groupBy("i", "j").agg(F.sum("n").alias("n_rules"))}
    for name, song in (("n_drivers", "prerule"), ("n_recommended", "postrule")):
        songs = levels.select(song, "support_level", "confidence_level").distinct()
        reached = lower(songs).select(song, "i", "j").distinct()
        counts[name] = reached.groupBy("i", "j").agg(F.count(F.lit(1)).alias(name))
    for table in counts.values():
        out = out.join(table, ["i", "j"], "left")
    return out.select("min_support", "min_confidence", *[F.coalesce(n, F.lit(0)).alias(n) for n in counts])


def rules_from_counts(
    counts: DataFrame, songs: DataFrame, n_baskets, min_support: float = 0.00001, min_confidence: float = 0.20
) -> DataFrame:
    """Rules from counted candidates; only those that reach both thresholds get the names of their songs."""
    kept = counts.withColumn("n_baskets", n_baskets).where(
        at_least_share("n_users", min_support, "n_baskets") & at_least_share("n_users", min_confidence, "listeners")
    )
    c = F.col("n_users").cast("double")
    n = F.col("n_baskets").cast("double")
    confidence = c / F.col("listeners").cast("double")
    return named_candidates(kept, songs).select(
        F.col("driver_id").alias("prerule"),
        F.col("also_id").alias("postrule"),
        (c / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("also_listeners").cast("double") / n)).alias("lift"),
    )


def shared_counts(
    taste: DataFrame, k: int = 10, factor: float = 0.1, min_confidence: float = 0.20
) -> tuple[DataFrame, DataFrame]:
    """Counted candidates with all that the top-``k`` lists of the three models need, and their songs.

    Most pairs are on no list and are left out where they are counted, so
    that the rest can be written once for all models.
    """
    passes = greater_than_share("co_count", factor, "counted_rows") | at_least_share("n_users", min_confidence, "listeners")
    return candidate_counts(taste, best=k, others=passes)


def models_from_counts(
    counts: DataFrame, songs: DataFrame, taste: DataFrame, k: int = 10, factor: float = 0.1, exact_ties: bool = False
) -> dict:
    """The CF, NB and AR top-k lists from the counts of :func:`shared_counts`."""
    return {
        "cf": cf_lists_from_counts(counts, songs, k),
        "nb": nb_top_k(nb_scores_from_counts(counts, songs, taste, factor), k, exact_ties),
        "ar": ar_top_k(rules_from_counts(counts, songs, basket_count(taste)), k),
    }


def label_rules(rules: DataFrame) -> DataFrame:
    """Display view: ``'A => B'`` (NULL when either side is NULL) and the three measures."""
    return rules.select(
        F.concat("prerule", F.lit(" => "), "postrule").alias("rule"),
        "support",
        "confidence",
        "lift",
    )


def ar_top_k(rules: DataFrame, k: int = 10) -> DataFrame:
    """Per antecedent, the ``k`` most confident consequents; NULL confidence ranks last."""
    renamed = rules.select(
        F.col("prerule").alias("driver_id"), F.col("postrule").alias("also_id"), "confidence"
    )
    ranked = top_k(renamed, ["driver_id"], [F.desc_nulls_last("confidence"), F.asc("also_id")], k)
    return ranked.select(*AR_COLUMNS)


def popularity_top_k(taste: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the most distinct listeners: the non-personal baseline.

    Counted per song first (partial aggregation keeps this cheap), then an
    ordered limit that keeps ``k`` rows per task; only those ``k`` rows are
    numbered in one place.
    """
    counts = (
        user_song_counts(taste)
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n_listeners"))
    )
    best = counts.orderBy(F.desc("n_listeners"), F.asc("song_id")).limit(k)
    order = Window.orderBy(F.desc("n_listeners"), F.asc("song_id"))
    return best.select("song_id", "n_listeners", F.row_number().over(order).alias("rank"))


# SQL statements of the models, ties broken as the operators break them.
CF_TOP10_SQL = """
WITH c AS (
  SELECT x.song_id AS driver_id, y.song_id AS also_id, count(y.play_count) AS co_count
  FROM taste x JOIN taste y ON x.user_id = y.user_id
  WHERE x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(y.play_count) >= 1),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY co_count DESC, also_id) AS rank FROM c)
SELECT driver_id, also_id, co_count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
NB_SCORES_SQL = """
WITH c AS (
  SELECT x.song_id AS driver_id, y.song_id AS also_id, count(y.play_count) AS co_count
  FROM taste x JOIN taste y ON x.user_id = y.user_id
  WHERE x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(y.play_count) >= 1),
r AS (SELECT song_id, count(play_count) AS n_rows FROM taste GROUP BY 1),
n AS (SELECT song_id, count(DISTINCT user_id) AS n_listeners FROM taste GROUP BY 1),
u AS (SELECT count(DISTINCT user_id) AS n_users FROM taste)
SELECT c.driver_id, c.also_id, c.co_count, n.n_listeners, u.n_users,
       c.co_count / n.n_listeners AS p_y,
       (u.n_users - c.co_count) / u.n_users AS p_n,
       (c.co_count / n.n_listeners) / NULLIF((u.n_users - c.co_count) / u.n_users, 0) AS adjust_p
FROM c JOIN r ON c.driver_id = r.song_id JOIN n ON c.also_id = n.song_id CROSS JOIN u
WHERE c.co_count * 10 > r.n_rows
"""
NB_TOP10_SQL = """
WITH s AS (""" + NB_SCORES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_id
        ORDER BY adjust_p DESC NULLS LAST, co_count DESC, also_id) AS rank FROM s)
SELECT driver_id, also_id, co_count, adjust_p, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
NB_TOP10_EXACT_TIES_SQL = """
WITH s AS (""" + NB_SCORES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY
        (co_count::HUGEINT * 10::HUGEINT ** 25)::HUGEINT // NULLIF(n_listeners * (n_users - co_count), 0) DESC NULLS LAST, also_id) AS rank FROM s)
SELECT driver_id, also_id, co_count, adjust_p, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
CF_TOP10_THRESHOLDED_SQL = """
WITH s AS (""" + NB_SCORES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY co_count DESC, also_id) AS rank FROM s)
SELECT driver_id, also_id, co_count, adjust_p, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT user_id, song_id FROM taste WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
nb AS (SELECT count(DISTINCT user_id) AS n FROM b),
ns AS (SELECT song_id, count(*) AS k FROM b GROUP BY 1),
c AS (SELECT x.song_id AS a, y.song_id AS b, count(*) AS c
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.song_id <> y.song_id GROUP BY 1, 2)
SELECT c.a AS prerule, c.b AS postrule, c.c / nb.n AS support, c.c / na.k AS confidence,
       (c.c / na.k) / (nb2.k / nb.n) AS lift
FROM c JOIN ns na ON c.a = na.song_id JOIN ns nb2 ON c.b = nb2.song_id CROSS JOIN nb
WHERE c.c * 100000 >= nb.n AND c.c * 5 >= na.k
"""
RULE_THRESHOLD_SWEEP_SQL = """
WITH rules AS (""" + ASSOCIATION_RULES_SQL.replace("SELECT c.a AS", "SELECT c.c, na.k, nb.n, c.a AS").split("WHERE c.c * 100000")[0] + """),
s(min_support, per_support) AS (VALUES (0.00001, 100000), (0.0001, 10000), (0.001, 1000), (0.01, 100)),
t(min_confidence, tenths) AS (VALUES (0.1, 1), (0.2, 2), (0.3, 3), (0.4, 4), (0.5, 5))
SELECT CAST(min_support AS DOUBLE) AS min_support, CAST(min_confidence AS DOUBLE) AS min_confidence,
       count(prerule) AS n_rules, count(DISTINCT prerule) AS n_drivers, count(DISTINCT postrule) AS n_recommended
FROM s CROSS JOIN t LEFT JOIN rules r ON r.c * per_support >= r.n AND r.c * 10 >= tenths * r.k
GROUP BY 1, 2
"""
AR_TOP10_MINED_SQL = """
WITH rules AS (""" + ASSOCIATION_RULES_SQL + """),
r AS (SELECT prerule AS driver_id, postrule AS also_id, confidence,
        row_number() OVER (PARTITION BY prerule ORDER BY confidence DESC NULLS LAST, postrule) AS rank FROM rules)
SELECT driver_id, also_id, confidence, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
RULE_LABELS_SQL = """
SELECT prerule || ' => ' || postrule AS rule, support, confidence, lift FROM rule_imports
"""


def ar_top_k_by_lift(rules: DataFrame, k: int = 10) -> DataFrame:
    """Per antecedent, the ``k`` consequents with the highest lift.

    Confidence favours popular consequents; lift divides that popularity
    out, so this list surfaces songs specifically tied to the driver.
    """
    renamed = rules.select(
        F.col("prerule").alias("driver_id"), F.col("postrule").alias("also_id"), "confidence", "lift"
    )
    ranked = top_k(renamed, ["driver_id"], [F.desc_nulls_last("lift"), F.desc("confidence"), F.asc("also_id")], k)
    return ranked.select("driver_id", "also_id", "lift", "confidence", "rank")


def list_overlap(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per driver present in either list: items in both, in either, and their Jaccard overlap."""
    a = first.select("driver_id", "also_id", F.lit(1).alias("in_first"))
    b = second.select("driver_id", "also_id", F.lit(1).alias("in_second"))
    both = a.join(b, ["driver_id", "also_id"], "full")
    per_driver = both.groupBy("driver_id").agg(
        F.count_if(F.col("in_first").isNotNull() & F.col("in_second").isNotNull()).alias("n_shared"),
        F.count(F.lit(1)).alias("n_union"),
    )
    return per_driver.withColumn("overlap", F.col("n_shared") / F.col("n_union"))
AR_TOP10_IMPORTED_SQL = """
SELECT driver_id, also_id, confidence, CAST(rank AS INTEGER) AS rank FROM (
  SELECT prerule AS driver_id, postrule AS also_id, confidence,
         row_number() OVER (PARTITION BY prerule ORDER BY confidence DESC NULLS LAST, postrule) AS rank
  FROM rule_imports)
WHERE rank <= 10
"""
LISTENING_LOG_TO_CF_NB_MODELS_SQL = """
SELECT 'cf' AS model, driver_id, also_id, co_count, CAST(NULL AS DOUBLE) AS adjust_p, rank FROM (""" + CF_TOP10_SQL + """)
UNION ALL
SELECT 'nb' AS model, driver_id, also_id, co_count, adjust_p, rank FROM (""" + NB_TOP10_SQL + """)
"""
RULE_MINING_TO_TOP10_SQL = AR_TOP10_MINED_SQL.replace(
    "FROM taste WHERE user_id IS NOT NULL",
    "FROM taste WHERE user_id NOT IN (SELECT user_id FROM test_panel) AND user_id IS NOT NULL",
)
