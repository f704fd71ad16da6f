"""Whole model jobs: CF and NB lists on all data, rule mining, and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators import models, pairs, split
from tastegraph.operators.counts import item_listeners
from tastegraph.sources.stage import StageStore
from tastegraph.sources.text_files import export_rules, read_rules_csv


def all_models(
    taste: DataFrame,
    store: StageStore,
    k: int = 10,
    prefix: str = "song",
    if_exists: str = "error",
    exact_ties: bool = False,
) -> dict[str, DataFrame]:
    """The top-``k`` lists of all three models.

    The pairs that can matter to a list are counted once and written with
    their songs as ``<prefix>_pairs`` and ``<prefix>_numbers``.
    """
    counts, songs = models.shared_counts(taste, k)
    songs = store.save(songs, f"{prefix}_numbers", if_exists)
    counts = store.save(counts, f"{prefix}_pairs", if_exists)
    return models.models_from_counts(counts, songs, taste, k, exact_ties=exact_ties)


def cf_nb_models(taste: DataFrame, store: StageStore, k: int = 10, factor: float = 0.1) -> DataFrame:
    """Count pairs once, then write the CF list, the NB scores and the NB list.

    Stops when a stage already exists (``error`` mode).  The pair table is
    written first and both models read it back, so the quadratic step runs
    once.  It is stored with numbers for songs, a fraction of the size of their
    ids; the view ``song_pairs`` shows it with the ids.  Returns both lists with a ``model`` column.
    """
    counts, songs = pairs.candidate_counts(taste)
    songs = store.save(songs, "song_numbers", "error")
    counts = store.save(counts, "numbered_pairs", "error")
    store.spark.sql(
        f"CREATE VIEW {store.name('song_pairs')} AS "
        "SELECT d.song_id AS driver_id, a.song_id AS also_id, p.n_users, p.co_count "
        f"FROM {store.name('numbered_pairs')} p JOIN {store.name('song_numbers')} d ON d.number = p.driver "
        f"JOIN {store.name('song_numbers')} a ON a.number = p.also"
    )
    store.save(item_listeners(taste), "song_listeners", "error")
    cf = store.save(models.cf_lists_from_counts(counts, songs, k), "cf_top10", "error")
    scores = store.save(models.nb_scores_from_counts(counts, songs, taste, factor), "nb_scores", "error")
    nb = store.save(models.nb_top_k(scores, k), "nb_top10", "error")
    return cf.select(
        F.lit("cf").alias("model"), "driver_id", "also_id", "co_count",
        F.lit(None).cast("double").alias("adjust_p"), "rank",
    ).unionByName(nb.select(F.lit("nb").alias("model"), "driver_id", "also_id", "co_count", "adjust_p", "rank"))


def rule_mining(
    taste: DataFrame,
    panel: DataFrame,
    store: StageStore,
    export_dir: str,
    k: int = 10,
    min_support: float = 0.00001,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine rules on training users, label them, export, re-read and rank them."""
    training = split.training_anti_join(taste, panel)
    rules = store.save(models.association_rules(training, min_support, min_confidence), "rules")
    store.save(models.label_rules(rules), "rule_labels")
    left_out = export_rules(rules, export_dir)
    store.save(left_out, "rules_left_out")
    reread = read_rules_csv(taste.sparkSession, export_dir)
    return store.save(models.ar_top_k(reread, k), "ar_top10")


def coverage(taste: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """Share of the played songs each model can recommend, from the written lists."""
    lists = all_models(taste, store, k)
    n_songs = taste.agg(F.count_distinct("song_id")).scalar()
    parts = []
    for name, top in lists.items():
        written = store.save(top, f"{name}_top{k}")
        parts.append(
            written.agg(
                F.count_distinct("driver_id").alias("n_drivers"),
                F.count_distinct("also_id").alias("n_recommended"),
            ).select(
                F.lit(name).alias("model"),
                "n_drivers",
                "n_recommended",
                F.try_divide(F.col("n_recommended").cast("double"), n_songs).alias("coverage"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
