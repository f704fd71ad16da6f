"""Held-out evaluation of the three item-to-item models.

The split is written once and every model is evaluated against the written
halves, so all models see the same seeds and targets even though the
history order is pseudo-random.  Models are built on the training rows
only (users outside the panel) and written before they are used, so the
flags follow from stored tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.exact import greater_than_share
from tastegraph.operators import evaluate as ev
from tastegraph.operators import models, split
from tastegraph.operators.events import UNIQUE_EVENTS_SQL, dedup_events
from tastegraph.plans.models import all_models
from tastegraph.sources.stage import StageStore
from tastegraph.sources.text_files import export_evaluation

MODEL_SCORES = {
    "cf": ["co_count"],
    "cf_thresholded": ["co_count", "adjust_p"],
    "nb": ["co_count", "adjust_p"],
    "ar": ["confidence"],
}
MODEL_SCORE = {"cf": "co_count", "nb": "adjust_p", "ar": "confidence"}


@dataclass
class HeldOutSplit:
    seeds: DataFrame
    targets: DataFrame
    training: DataFrame


def write_split(
    taste: DataFrame,
    panel: DataFrame,
    store: StageStore,
    seed: int = 42,
    if_exists: str = "error",
    write_training: bool = False,
) -> HeldOutSplit:
    """Number the panel users' histories once and write both halves.

    Training rows (every row whose user is not in the panel) are written too
    when ``write_training``; otherwise they stay a lazy anti join.
    """
    numbered = split.number_history(split.holdout_interactions(taste, panel), seed)
    seeds = store.save(split.seed_half(numbered), "seed_half", if_exists)
    targets = store.save(split.target_half(numbered), "target_half", if_exists)
    training = split.training_anti_join(taste, panel)
    if write_training:
        training = store.save(training, "training", if_exists)
    return HeldOutSplit(seeds, targets, training)


def build_model(name: str, training: DataFrame, k: int = 10, nb_factor: float = 0.1) -> DataFrame:
    """The top-k lists of model ``cf``, ``cf_thresholded``, ``nb`` or ``ar`` built on ``training``."""
    if name == "cf":
        return models.cf_lists(training, k)
    if name == "cf_thresholded":
        return models.cf_top_k_thresholded(models.nb_scores(training, nb_factor), k)
    if name == "nb":
        return models.nb_top_k(models.nb_scores(training, nb_factor), k)
    if name == "ar":
        return models.ar_top_k(models.association_rules(training), k)
    raise ValueError(f"unknown model {name!r}")


def evaluate_written(
    name: str,
    held_out: HeldOutSplit,
    store: StageStore,
    if_exists: str = "error",
    k: int = 10,
    model: DataFrame | None = None,
) -> DataFrame:
    """Write model ``name`` built on the training rows, then flag its recommendations."""
    built = model if model is not None else build_model(name, held_out.training, k)
    written = store.save(built, f"{name}_top{k}", if_exists)
    return ev.evaluate_model(written, held_out.seeds, held_out.targets, MODEL_SCORES[name])


def evaluate_to_file(
    name: str, held_out: HeldOutSplit, store: StageStore, export_dir: str, model: DataFrame | None = None
) -> DataFrame:
    """:func:`evaluate_written`, its rows stored and also exported as one headerless CSV file, overwriting."""
    flagged = store.save(evaluate_written(name, held_out, store, model=model), f"{name}_evaluation")
    store.save(export_evaluation(flagged, export_dir, single_file=True), f"{name}_evaluation_left_out")
    return flagged


def shared_models(
    held_out: HeldOutSplit, store: StageStore, if_exists: str = "error", k: int = 10, exact_ties: bool = False
) -> dict:
    """All three models of the training rows, their pairs counted once."""
    return all_models(held_out.training, store, k, "training", if_exists, exact_ties)


def evaluate_popularity_written(
    held_out: HeldOutSplit, store: StageStore, if_exists: str = "error", k: int = 10
) -> DataFrame:
    """Write the popularity list of the training rows, then flag it for every test user."""
    popular = store.save(models.popularity_top_k(held_out.training, k), f"popularity_top{k}", if_exists)
    return ev.evaluate_popularity(popular, held_out.seeds, held_out.targets)


def compare_written(
    held_out: HeldOutSplit, store: StageStore, if_exists: str = "error", k: int = 10
) -> DataFrame:
    """Hit metrics of all three models on one written split, side by side."""
    built = shared_models(held_out, store, if_exists, k)
    evaluations = {}
    for name in ("cf", "nb", "ar"):
        evaluations[name] = store.save(
            evaluate_written(name, held_out, store, if_exists, k, built[name]),
            f"{name}_evaluation",
            if_exists,
        )
    return ev.compare_models(evaluations, held_out.targets, k)


def time_ordered_split(events: DataFrame, panel: DataFrame, store: StageStore) -> HeldOutSplit:
    """Halve the panel users' histories by time: the songs played first are seeds, the later ones targets.

    Each song counts from its first play; the training rows are those of all
    other users, one per (user, song).
    """
    known = dedup_events(events).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    history = store.save(known.groupBy("user_id", "song_id").agg(F.min("played_at").alias("first_played")), "first_plays")
    tested = panel.select("user_id").distinct()
    own = Window.partitionBy("user_id")
    numbered = history.join(tested, "user_id", "left_semi").select(
        "user_id",
        "song_id",
        F.count(F.lit(1)).over(own).alias("n_items"),
        F.row_number().over(own.orderBy("first_played", "song_id")).alias("rank"),
    )
    training = history.join(tested, "user_id", "left_anti").select("user_id", "song_id", F.lit(1).alias("play_count"))
    return HeldOutSplit(
        store.save(split.seed_half(numbered), "seeds"),
        store.save(split.target_half(numbered), "targets"),
        store.save(training, "training"),
    )


def time_ordered_evaluation(events: DataFrame, panel: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """Hit metrics of all three models when they have to predict what test users took up later."""
    held_out = time_ordered_split(events, panel, store)
    out = None
    for name, built in shared_models(held_out, store, k=k, exact_ties=True).items():
        flagged = store.save(evaluate_written(name, held_out, store, k=k, model=built), f"{name}_evaluation")
        metrics = ev.hit_metrics(flagged, held_out.targets, name, k)
        out = metrics if out is None else out.unionByName(metrics)
    return out


def nb_factor_sweep(
    held_out: HeldOutSplit,
    store: StageStore,
    factors=(0.1, 0.2, 0.3, 0.4, 0.5),
    if_exists: str = "error",
    k: int = 10,
) -> DataFrame:
    """Hit metrics of the conditional model for each threshold factor on one split.

    Candidates that pass the smallest factor are scored and written once;
    every larger factor only filters that table, since its kept pairs are a
    subset.  The flagged rows of the n-th factor are kept as ``nb_evaluation_n``.
    """
    lowest = min(factors)
    scored = store.save(
        models.nb_scores(held_out.training, lowest, keep_driver_rows=True), "nb_candidates", if_exists
    )
    parts = []
    for f in factors:
        kept = scored.where(greater_than_share("co_count", f, "driver_rows"))
        flagged = store.save(
            ev.evaluate_model(models.nb_top_k(kept, k), held_out.seeds, held_out.targets, MODEL_SCORES["nb"]),
            f"nb_evaluation_{len(parts) + 1}",
            if_exists,
        )
        metrics = ev.hit_metrics(flagged, held_out.targets, None, k)
        parts.append(metrics.select(F.lit(float(f)).alias("factor"), *metrics.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_evaluation(
    taste: DataFrame,
    panel: DataFrame,
    store: StageStore,
    export_dir: str,
    seed: int = 42,
    k: int = 10,
) -> DataFrame:
    """The whole evaluation job; stages already present are kept on a re-run.

    Writes the halves, the training rows, the three top-k models, each
    model's flagged rows (also exported as headerless CSV under
    ``export_dir/<model>``, overwriting) and the per-cut-off hit metrics.
    Returns one row per (model, user, seed, recommendation) with a generic
    ``score`` column.
    """
    keep = "ignore"
    held_out = write_split(taste, panel, store, seed, keep, write_training=True)
    built = shared_models(held_out, store, keep, k)
    parts = []
    metrics = []
    for name in ("cf", "nb", "ar"):
        flagged = store.save(
            evaluate_written(name, held_out, store, keep, k, built[name]), f"{name}_evaluation", keep
        )
        store.save(export_evaluation(flagged, f"{export_dir}/{name}"), f"{name}_evaluation_left_out", keep)
        metrics.append(ev.hit_metrics(flagged, held_out.targets, name, k))
        parts.append(
            flagged.select(
                F.lit(name).alias("model"),
                "user_id",
                "item_id",
                "also_id",
                F.col(MODEL_SCORE[name]).cast("double").alias("score"),
                "rank",
                "predicted_song",
            )
        )
    all_metrics = metrics[0]
    for m in metrics[1:]:
        all_metrics = all_metrics.unionByName(m)
    store.save(all_metrics, "hit_metrics", keep)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL statement of the time-ordered evaluation, over ``play_events`` and ``test_panel``.
def _time_ordered_sql() -> str:
    lists = {"cf": models.CF_TOP10_SQL, "nb": models.NB_TOP10_EXACT_TIES_SQL, "ar": models.AR_TOP10_MINED_SQL}
    parts = [
        f"SELECT '{name}' AS model, driver_id, also_id, rank FROM (" + re.sub(r"\btaste\b", "training", sql) + ")"
        for name, sql in lists.items()
    ]
    return """
WITH h AS MATERIALIZED (SELECT user_id, song_id, min(played_at) AS first FROM (""" + UNIQUE_EVENTS_SQL + """)
      WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2),
training AS MATERIALIZED (SELECT user_id, song_id, 1 AS play_count FROM h WHERE user_id NOT IN (SELECT user_id FROM test_panel)),
n AS MATERIALIZED (SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS n,
       row_number() OVER (PARTITION BY user_id ORDER BY first, song_id) AS place
      FROM h WHERE user_id IN (SELECT user_id FROM test_panel)),
m AS MATERIALIZED (""" + " UNION ALL ".join(parts) + """),
e AS (SELECT m.model, m.rank, s.user_id, m.also_id, t.song_id IS NOT NULL AS hit FROM n s JOIN m ON m.driver_id = s.song_id
      LEFT JOIN n t ON t.user_id = s.user_id AND t.song_id = m.also_id AND t.place * 2 > t.n WHERE s.place * 2 <= s.n)
SELECT model, CAST(cutoff AS INTEGER) AS cutoff, count(e.rank) AS predictions, count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit) / NULLIF(count(e.rank), 0) AS precision,
       count(DISTINCT (user_id, also_id)) FILTER (hit) / NULLIF((SELECT count(*) FROM n WHERE place * 2 > n), 0) AS recall,
       count(DISTINCT user_id) FILTER (hit) / NULLIF((SELECT count(DISTINCT user_id) FROM n), 0) AS user_hit_rate
FROM (VALUES ('cf'), ('nb'), ('ar')) k(model) CROSS JOIN range(1, 11) c(cutoff)
LEFT JOIN e USING (model) WHERE e.rank IS NULL OR e.rank <= cutoff GROUP BY 1, 2
"""


TIME_ORDERED_EVALUATION_SQL = _time_ordered_sql()
