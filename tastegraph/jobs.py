"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

These are the library's entry points for batch use.  Each reads the tables
it needs from ``data_dir`` (see :mod:`tastegraph.tables`) and composes the
operators; nothing runs until the caller writes or collects the result.

What a run may want to set differently (list length ``k``, thresholds, seeds)
is a keyword argument with the usual value as its default; the command line
passes them with ``--set``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import (
    audience,
    catalog,
    charts,
    concurrency,
    counts,
    events,
    factors,
    graph,
    models,
    pairs,
    patterns,
    rollup,
    similarity,
    sketches,
    split,
)
from tastegraph.operators import evaluate as ev
from tastegraph.plans import deliveries as delivery_plan
from tastegraph.plans import erasure, evaluation, hit_probability
from tastegraph.plans import models as model_plan
from tastegraph.plans import next_songs, playlists, recordings, refresh
from tastegraph.plans import splits as split_plan
from tastegraph.sources import lines, text_files
from tastegraph.sources.stage import StageStore
from tastegraph.sources.text_files import read_evaluation_csv
from tastegraph.tables import read_table


def _taste(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taste")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct user id of the listening table (NULL included), the first step of user sampling."""
    return counts.distinct_users(_taste(spark, data_dir))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct non-NULL users, as one row."""
    return counts.total_users(_taste(spark, data_dir))


def item_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per song, NULL songs as one group."""
    return counts.item_listeners(_taste(spark, data_dir))


def driver_thresholds(spark: SparkSession, data_dir: str, factor: float = 0.1) -> DataFrame:
    """Per song, its counted rows and the share of them a candidate's shared count must exceed."""
    return counts.driver_thresholds(_taste(spark, data_dir), factor)


def song_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: rows, distinct listeners, total plays and the largest single count."""
    return counts.song_play_stats(_taste(spark, data_dir))


def user_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct songs, total plays, rows and the pair count their history adds."""
    return counts.user_history_stats(_taste(spark, data_dir))


def play_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per play-count bucket, missing and non-positive counts included."""
    return counts.play_count_histogram(_taste(spark, data_dir))


def taste_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, song), repeated rows merged by summing their counts."""
    return counts.taste_dedup_merge(_taste(spark, data_dir))


def cooccurrence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-listener counts of every ordered song pair, counted over joined rows."""
    return pairs.cooccurrence_rows(_taste(spark, data_dir))


def cooccurrence_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shared listeners of every ordered song pair; symmetric."""
    return pairs.cooccurrence_users(_taste(spark, data_dir))


def cf_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per driver song, the ten candidates with the most shared listeners."""
    return models.cf_lists(_taste(spark, data_dir), k)


def nb_scores(spark: SparkSession, data_dir: str, factor: float = 0.1) -> DataFrame:
    """Conditional scores of the candidates passing a tenth of the driver's counted rows."""
    return models.nb_scores(_taste(spark, data_dir), factor)


def nb_top10(spark: SparkSession, data_dir: str, k: int = 10, factor: float = 0.1) -> DataFrame:
    """Per driver song, the ten candidates with the highest conditional score."""
    return models.nb_top_k(models.nb_scores(_taste(spark, data_dir), factor), k)


def cf_top10_thresholded(spark: SparkSession, data_dir: str, k: int = 10, factor: float = 0.1) -> DataFrame:
    """Shared-listener lists over the conditional model's kept pairs, carrying its score."""
    return models.cf_top_k_thresholded(models.nb_scores(_taste(spark, data_dir), factor), k)


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.00001, min_confidence: float = 0.2
) -> DataFrame:
    """One-to-one song rules over per-user baskets at support 0.00001 and confidence 0.2."""
    return models.association_rules(_taste(spark, data_dir), min_support, min_confidence)


def ar_top10_mined(
    spark: SparkSession, data_dir: str, k: int = 10, min_support: float = 0.00001, min_confidence: float = 0.2
) -> DataFrame:
    """Per antecedent song, the ten most confident mined rules."""
    return models.ar_top_k(association_rules(spark, data_dir, min_support, min_confidence), k)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules, driver songs and recommended songs left at each minimum support and confidence."""
    supports, confidences = (0.00001, 0.0001, 0.001, 0.01), (0.1, 0.2, 0.3, 0.4, 0.5)
    store = StageStore.fresh(spark, "rule_threshold_sweep")
    levels = store.save(models.rule_levels(_taste(spark, data_dir), supports, confidences), "rule_levels")
    return models.rule_threshold_sweep(levels, supports, confidences)


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported rules as 'A => B' display rows with their measures."""
    return models.label_rules(read_table(spark, data_dir, "rule_imports"))


def ar_top10_imported(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per antecedent song, the ten most confident imported rules."""
    return models.ar_top_k(read_table(spark, data_dir, "rule_imports"), k)


# ---------------------------------------------------------------------------
# Splits and held-out evaluation

def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_panel")


def sample_users(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, max_users: int = 1000, seed: int = 42
) -> DataFrame:
    """About 0.1% of the users (at most 1,000), chosen by a seeded hash and lower-cased."""
    return split.sample_users(_taste(spark, data_dir), fraction, max_users, seed)


def holdout_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listening row of the test panel's users."""
    return split.holdout_interactions(_taste(spark, data_dir), _panel(spark, data_dir))


def training_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows under NOT IN semantics: rows without a user are dropped."""
    return split.training_not_in(_taste(spark, data_dir), _panel(spark, data_dir))


def training_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows under anti-join semantics: rows without a user are kept."""
    return split.training_anti_join(_taste(spark, data_dir), _panel(spark, data_dir))


def lowercase_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel and training sides after lower-casing every user id."""
    return split.lowercase_split(_taste(spark, data_dir), _panel(spark, data_dir))


def number_history(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The panel users' distinct songs numbered 1..n in a seeded order."""
    return split.number_history(holdout_interactions(spark, data_dir), seed)


def seed_half(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The predictor half of each panel user's numbered history."""
    return split.seed_half(number_history(spark, data_dir, seed))


def target_half(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The half of each panel user's history that the models must predict."""
    return split.target_half(number_history(spark, data_dir, seed))


def train_test_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, max_users: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample users, write the test and training sides and export the test set."""
    store = StageStore.fresh(spark, "train_test_split")
    export_dir = f"{store.location}/exports/test_set"
    return split_plan.train_test_split(_taste(spark, data_dir), store, export_dir, fraction, max_users, seed)


def _held_out(spark: SparkSession, data_dir: str, job: str, seed: int = 42):
    store = StageStore.fresh(spark, job)
    return store, evaluation.write_split(_taste(spark, data_dir), _panel(spark, data_dir), store, seed)


def evaluate_cf(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Shared-listener recommendations from each panel user's seeds, flagged against their targets."""
    store, held_out = _held_out(spark, data_dir, "evaluate_cf", seed)
    return evaluation.evaluate_written("cf", held_out, store, k=k)


def evaluate_nb(
    spark: SparkSession, data_dir: str, k: int = 10, factor: float = 0.1, seed: int = 42
) -> DataFrame:
    """Conditional-score recommendations from each panel user's seeds, flagged against their targets."""
    store, held_out = _held_out(spark, data_dir, "evaluate_nb", seed)
    model = models.nb_top_k(models.nb_scores(held_out.training, factor), k)
    return evaluation.evaluate_written("nb", held_out, store, k=k, model=model)


def evaluate_ar(
    spark: SparkSession, data_dir: str, k: int = 10, min_support: float = 0.00001, min_confidence: float = 0.2, seed: int = 42
) -> DataFrame:
    """Rule recommendations from each panel user's seeds, flagged against their targets."""
    store, held_out = _held_out(spark, data_dir, "evaluate_ar", seed)
    model = models.ar_top_k(models.association_rules(held_out.training, min_support, min_confidence), k)
    return evaluation.evaluate_written("ar", held_out, store, k=k, model=model)


def evaluate_cf_thresholded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholded shared-listener recommendations, flagged against the panel's targets and exported."""
    store, held_out = _held_out(spark, data_dir, "evaluate_cf_thresholded")
    return evaluation.evaluate_to_file("cf_thresholded", held_out, store, f"{store.location}/exports/evaluation")


def evaluate_ar_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations of rules mined elsewhere, flagged against the panel's targets and exported."""
    store, held_out = _held_out(spark, data_dir, "evaluate_ar_imported")
    export_dir = f"{store.location}/exports/evaluation"
    return evaluation.evaluate_to_file("ar", held_out, store, export_dir, ar_top10_imported(spark, data_dir))


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity list for every panel user with seeds, flagged against their targets."""
    store, held_out = _held_out(spark, data_dir, "evaluate_popularity")
    return evaluation.evaluate_popularity_written(held_out, store)


def popularity_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten songs with the most distinct training listeners: the non-personal baseline."""
    training = split.training_anti_join(_taste(spark, data_dir), _panel(spark, data_dir))
    return models.popularity_top_k(training, k)


def hit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions, hits, precision, recall and user hit rate of the CF lists at cut-offs 1 to 10."""
    store, held_out = _held_out(spark, data_dir, "hit_metrics")
    flagged = store.save(evaluation.evaluate_written("cf", held_out, store), "cf_evaluation")
    return ev.hit_metrics(flagged, held_out.targets, "cf", 10)


def compare_models(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Hit metrics of the three models on one written split, side by side."""
    store, held_out = _held_out(spark, data_dir, "compare_models", seed)
    return evaluation.compare_written(held_out, store, k=k)


def nb_factor_sweep(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Hit metrics of the conditional model for threshold factors 0.1 to 0.5."""
    store, held_out = _held_out(spark, data_dir, "nb_factor_sweep", seed)
    return evaluation.nb_factor_sweep(held_out, store, k=k)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole evaluation job: split, three models, flagged rows, exports and metrics."""
    store = StageStore.fresh(spark, "holdout_evaluation")
    return evaluation.holdout_evaluation(
        _taste(spark, data_dir), _panel(spark, data_dir), store, f"{store.location}/exports"
    )


def export_evaluation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flagged CF rows as headerless CSV (overwriting) and read them back."""
    store, held_out = _held_out(spark, data_dir, "export_evaluation_csv")
    flagged = evaluation.evaluate_written("cf", held_out, store)
    folder = f"{store.location}/exports/cf_evaluation"
    text_files.export_evaluation(flagged, folder, mode="error")
    store.save(text_files.export_evaluation(flagged, folder), "cf_evaluation_left_out")
    return read_evaluation_csv(spark, folder, flagged.schema)


def user_top10_from_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel user, ten unheard songs scored by summed shared-listener counts."""
    taste, panel = _taste(spark, data_dir), _panel(spark, data_dir)
    history = split.holdout_interactions(taste, panel).where(F.col("song_id").isNotNull())
    return similarity.user_top_k_from_pairs(history, split.training_anti_join(taste, panel), 10)


def similar_users_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel user, the ten users sharing the most songs with them."""
    return similarity.similar_users_top_k(_taste(spark, data_dir), _panel(spark, data_dir), 10)


def latent_factor_song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song vectors from implicit-feedback ALS over all listening rows."""
    store = StageStore.fresh(spark, "latent_factor_song_vectors")
    return factors.song_vectors(_taste(spark, data_dir), store)


def latent_factor_user_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel user, ten unheard songs ranked by a factor model trained without their targets."""
    store, held_out = _held_out(spark, data_dir, "latent_factor_user_top10")
    return factors.panel_top_k(held_out, store, 10)


# ---------------------------------------------------------------------------
# Models on all data and their whole jobs

def listening_log_to_cf_nb_models(spark: SparkSession, data_dir: str, k: int = 10, factor: float = 0.1) -> DataFrame:
    """The whole model job: pair table, listener counts, CF and NB lists, all written."""
    store = StageStore.fresh(spark, "listening_models")
    return model_plan.cf_nb_models(_taste(spark, data_dir), store, k, factor)


def rule_mining_to_top10(
    spark: SparkSession, data_dir: str, k: int = 10, min_support: float = 0.00001, min_confidence: float = 0.2
) -> DataFrame:
    """The whole rule job: mine on training users, label, export, re-read and rank."""
    store = StageStore.fresh(spark, "rule_mining")
    export_dir = f"{store.location}/exports/rules"
    return model_plan.rule_mining(
        _taste(spark, data_dir), _panel(spark, data_dir), store, export_dir, k, min_support, min_confidence
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the played songs each model can recommend."""
    store = StageStore.fresh(spark, "recommendation_coverage")
    return model_plan.coverage(_taste(spark, data_dir), store)


def jaccard_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, the ten songs whose listener sets overlap it most by Jaccard."""
    return similarity.jaccard_top_k(_taste(spark, data_dir), 10)


def cosine_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, the ten songs closest by cosine of binary listener vectors."""
    return similarity.cosine_top_k(_taste(spark, data_dir), 10)


def song_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of songs in the co-listening graph."""
    pairs_ = pairs.cooccurrence_users(_taste(spark, data_dir))
    edges = pairs_.select(F.col("driver_id").alias("src"), F.col("also_id").alias("dst"), F.col("co_count").alias("weight"))
    return graph.pagerank(edges)


def song_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of songs linked by at least three shared listeners."""
    links = pairs.cooccurrence_users(_taste(spark, data_dir)).where(
        (F.col("co_count") >= 3) & (F.col("driver_id") < F.col("also_id"))
    )
    return graph.connected_components(links.select(F.col("driver_id").alias("src"), F.col("also_id").alias("dst")))


# ---------------------------------------------------------------------------
# Sketches

def approx_item_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per song."""
    return sketches.approx_item_listeners(_taste(spark, data_dir))


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users."""
    return sketches.approx_total_users(_taste(spark, data_dir))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each song's play counts."""
    return sketches.approx_play_count_quantiles(_taste(spark, data_dir))


def minhash_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song pairs with listener-set Jaccard of at least 0.5, found by MinHash LSH."""
    return sketches.minhash_similar_songs(_taste(spark, data_dir))


def sampled_cooccurrence_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts estimated from a 10% user sample, scaled up."""
    return sketches.sampled_cooccurrence_estimate(_taste(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs holding at least 1% of all deduplicated play events."""
    return sketches.heavy_hitters(events.dedup_events(read_table(spark, data_dir, "play_events")))


# ---------------------------------------------------------------------------
# Catalog and data quality

def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "songs")


def catalog_song_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog entry per song: its smallest track and its track count."""
    return catalog.catalog_song_entries(_songs(spark, data_dir))


def catalog_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs listed under several ids with the same normalised title and artist."""
    return catalog.catalog_duplicate_songs(_songs(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids whose printed names differ across the merged catalog's tracks, case aside."""
    return catalog.artist_name_variants(catalog_upsert(spark, data_dir))


def cold_start_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs nobody has played."""
    return catalog.cold_start_songs(_songs(spark, data_dir), _taste(spark, data_dir))


def orphan_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs missing from the catalog, with their rows and listeners."""
    return catalog.orphan_triplets(_taste(spark, data_dir), _songs(spark, data_dir))


def taste_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per named data-quality check of the listening table."""
    return catalog.taste_quality_report(_taste(spark, data_dir), _songs(spark, data_dir))


def cf_top10_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-listener top-10 lists with titles and artists from the catalog."""
    return catalog.with_titles(cf_top10(spark, data_dir), _songs(spark, data_dir))


def artist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, the ten artists sharing the most listeners."""
    entries = catalog.catalog_song_entries(_songs(spark, data_dir))
    return similarity.artist_cooccurrence(_taste(spark, data_dir), entries, 10)


# ---------------------------------------------------------------------------
# Deliveries, imports and exports

def scan_taste_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered triplet lines read as a schema-on-read table: unparsable fields become NULL."""
    return lines.scan_taste_tsv(read_table(spark, data_dir, "taste_lines"))


def load_taste_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of delivered triplet lines with a reject log and reasons."""
    store = StageStore.fresh(spark, "load_taste")
    return delivery_plan.load_taste(read_table(spark, data_dir, "taste_lines"), store)


def load_catalog_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of delivered catalog lines with a reject log."""
    store = StageStore.fresh(spark, "load_catalog")
    return delivery_plan.load_catalog(read_table(spark, data_dir, "song_lines"), store)


def delivery_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered users with no rows yet in the listening table."""
    parsed = lines.load_taste_lines(read_table(spark, data_dir, "taste_lines"))
    return delivery_plan.new_listeners(parsed, _taste(spark, data_dir))


def taste_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a triplet delivery into the stored triplets and publish them atomically."""
    store = StageStore.fresh(spark, "taste_delta_upsert")
    return delivery_plan.taste_delta_upsert(
        _taste(spark, data_dir), read_table(spark, data_dir, "taste_lines"), store
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a catalog delivery by track and publish the catalog atomically."""
    store = StageStore.fresh(spark, "catalog_upsert")
    return delivery_plan.catalog_upsert(
        _songs(spark, data_dir), read_table(spark, data_dir, "song_lines"), store
    )


def scan_rules_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported rules as a typed table, every row kept."""
    return text_files.scan_rules(read_table(spark, data_dir, "rule_imports"), narrow=False)


def export_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rules as headerless CSV and read them back unchanged."""
    store = StageStore.fresh(spark, "export_rules")
    folder = f"{store.location}/exports/rules"
    left_out = text_files.export_rules(read_table(spark, data_dir, "rule_imports"), folder)
    store.save(left_out, "rules_left_out")
    return text_files.read_rules_csv(spark, folder)


def export_holdout_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel's listening rows as headerless CSV and read them back."""
    store = StageStore.fresh(spark, "export_holdout")
    folder = f"{store.location}/exports/test_set"
    rows = holdout_interactions(spark, data_dir)
    store.save(text_files.export_holdout(rows, folder), "test_set_left_out")
    return text_files.read_holdout_csv(spark, folder)


def save_stage_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a stage under the fail, keep and refill modes and report each outcome."""
    store = StageStore.fresh(spark, "save_stage_modes")
    return delivery_plan.save_stage_modes(_taste(spark, data_dir), store)


# ---------------------------------------------------------------------------
# Play events in batch

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_events")


def daily_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play day, the ten songs with the most distinct listeners."""
    return events.daily_trending(_events(spark, data_dir), 10)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sessions split by more than thirty minutes of silence."""
    return events.listening_sessions(_events(spark, data_dir))


def session_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song pairs by the number of listening sessions in which both were played."""
    return events.session_cooccurrence(_events(spark, data_dir))


def daily_partitioned_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day triplets written one folder per day, replacing only the days touched."""
    store = StageStore.fresh(spark, "daily_triplets")
    return delivery_plan.daily_partitioned_triplets(_events(spark, data_dir), f"{store.location}/daily_triplets")


# ---------------------------------------------------------------------------
# Further model views

def ar_top10_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mined rules ranked per antecedent by lift instead of confidence."""
    return models.ar_top_k_by_lift(models.association_rules(_taste(spark, data_dir)), 10)


def cf_nb_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the shared-listener and conditional-score top-10 lists agree, per driver."""
    store = StageStore.fresh(spark, "cf_nb_overlap")
    taste = _taste(spark, data_dir)
    built = model_plan.all_models(taste, store, 10)
    return models.list_overlap(built["cf"], built["nb"])


def play_chart_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the chart rank its song had last reached before that day."""
    return charts.play_chart_rank(_events(spark, data_dir))


def concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most listeners in a session at the same moment."""
    return concurrency.concurrent_listeners(events.listening_sessions(_events(spark, data_dir)))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, returning and total listeners of each artist by week, from stored summaries."""
    store = StageStore.fresh(spark, "audience_overlap")
    summaries = store.save(audience.weekly_summaries(_events(spark, data_dir)), "weekly_summaries")
    return audience.audience_overlap(summaries, _songs(spark, data_dir))


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners by day, client and artist with every subtotal."""
    store = StageStore.fresh(spark, "plays_rollup")
    return rollup.plays_rollup(_events(spark, data_dir), _songs(spark, data_dir), store)


def taste_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and deletes between two loads of the listening table, written and proven by a replay."""
    store = StageStore.fresh(spark, "taste_change_feed")
    return delivery_plan.taste_change_feed(read_table(spark, data_dir, "taste_previous"), _taste(spark, data_dir), store)


# ---------------------------------------------------------------------------
# Patterns of songs

def multi_song_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with one or two antecedent songs at support 0.01 and confidence 0.2."""
    return patterns.multi_song_rules(_taste(spark, data_dir), StageStore.fresh(spark, "multi_song_rules"))


def listening_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of two to four songs that several listening sessions play in the same order."""
    songs = events.session_songs(_events(spark, data_dir))
    return patterns.listening_sequences(songs, StageStore.fresh(spark, "listening_sequences"))


# ---------------------------------------------------------------------------
# Whole jobs

def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both deliveries into the stored tables and rebuild both top-10 models with new titles."""
    tables = [read_table(spark, data_dir, name) for name in ("taste", "songs", "taste_lines", "song_lines")]
    return refresh.nightly_refresh(*tables, StageStore.fresh(spark, "nightly_refresh"))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver song, how its shared-listener list changed since the earlier load of the listening table."""
    before, store = read_table(spark, data_dir, "taste_previous"), StageStore.fresh(spark, "model_drift_report")
    return refresh.model_drift_report(before, _taste(spark, data_dir), store)


def time_ordered_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit metrics of the three models on the songs that panel users took up later."""
    store = StageStore.fresh(spark, "time_ordered_evaluation")
    return evaluation.time_ordered_evaluation(_events(spark, data_dir), _panel(spark, data_dir), store)


def recording_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording, the ten others with the most shared listeners, spellings and duplicate songs merged."""
    store = StageStore.fresh(spark, "recording_top10")
    return recordings.recording_top_k(_taste(spark, data_dir), _songs(spark, data_dir), store)


def next_song_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the next song of later sessions is among those that followed before."""
    return next_songs.next_song_evaluation(_events(spark, data_dir), StageStore.fresh(spark, "next_song_evaluation"))


def listener_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unheard songs per listener from all three models, at most two of an artist."""
    store = StageStore.fresh(spark, "listener_playlists")
    return playlists.listener_playlists(_taste(spark, data_dir), _songs(spark, data_dir), store)


def listener_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget the panel's listeners in every table; the pair counts that fall."""
    listener = erasure.listener_key("user_id")
    tables = {name: (read_table(spark, data_dir, name), listener) for name in ("taste", "taste_previous", "play_events")}
    tables["taste_lines"] = read_table(spark, data_dir, "taste_lines"), erasure.line_listener("line")
    return erasure.erase_listeners(tables, _panel(spark, data_dir), StageStore.fresh(spark, "listener_erasure"))


def learned_hit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suggestion for a tenth of the listeners with its learned probability of being listened to."""
    store = StageStore.fresh(spark, "learned_hit_probability")
    return hit_probability.learned_hit_probability(_taste(spark, data_dir), store)
