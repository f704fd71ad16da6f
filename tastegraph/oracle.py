"""Independent SQL statements of what exact queries return.

Each statement is written from the definition of the result, over views
named after the input tables (``taste``, ``songs``, ...), in a dialect that
DuckDB runs; tests compare the Spark jobs against them.  The statements
live beside the operators they check; this module only gathers them under
the job names.
"""

from __future__ import annotations

from tastegraph.operators import (
    charts,
    concurrency,
    counts,
    evaluate,
    events,
    models,
    pairs,
    rollup,
    sketches,
    split,
)
from tastegraph.plans import evaluation, next_songs
from tastegraph.sources import changes, text_files

ORACLE_SQL: dict[str, str] = {
    "distinct_users": counts.DISTINCT_USERS_SQL,
    "total_users": counts.TOTAL_USERS_SQL,
    "item_listeners": counts.ITEM_LISTENERS_SQL,
    "driver_thresholds": counts.DRIVER_THRESHOLDS_SQL,
    "song_play_stats": counts.SONG_PLAY_STATS_SQL,
    "user_history_stats": counts.USER_HISTORY_STATS_SQL,
    "play_count_histogram": counts.PLAY_COUNT_HISTOGRAM_SQL,
    "taste_dedup_merge": counts.TASTE_DEDUP_MERGE_SQL,
    "cooccurrence_rows": pairs.COOCCURRENCE_ROWS_SQL,
    "cooccurrence_users": pairs.COOCCURRENCE_USERS_SQL,
    "cf_top10": models.CF_TOP10_SQL,
    "nb_scores": models.NB_SCORES_SQL,
    "nb_top10": models.NB_TOP10_SQL,
    "cf_top10_thresholded": models.CF_TOP10_THRESHOLDED_SQL,
    "association_rules": models.ASSOCIATION_RULES_SQL,
    "ar_top10_mined": models.AR_TOP10_MINED_SQL,
    "rule_labels": models.RULE_LABELS_SQL,
    "ar_top10_imported": models.AR_TOP10_IMPORTED_SQL,
    "listening_log_to_cf_nb_models": models.LISTENING_LOG_TO_CF_NB_MODELS_SQL,
    "rule_mining_to_top10": models.RULE_MINING_TO_TOP10_SQL,
    "scan_rules_import": text_files.SCAN_RULES_IMPORT_SQL,
    "export_rules_csv": text_files.EXPORT_RULES_CSV_SQL,
    "export_holdout_csv": text_files.EXPORT_HOLDOUT_CSV_SQL,
    "daily_trending_songs": events.DAILY_TRENDING_SONGS_SQL,
    "holdout_interactions": split.HOLDOUT_INTERACTIONS_SQL,
    "training_not_in": split.TRAINING_NOT_IN_SQL,
    "training_anti_join": split.TRAINING_ANTI_JOIN_SQL,
    "lowercase_split": split.LOWERCASE_SPLIT_SQL,
    "number_history": split.NUMBER_HISTORY_SQL,
    "seed_half": split.SEED_HALF_SQL,
    "target_half": split.TARGET_HALF_SQL,
    "evaluate_cf": evaluate.EVALUATE_CF_SQL,
    "export_evaluation_csv": evaluate.EVALUATE_CF_SQL,
    "heavy_hitter_songs": sketches.HEAVY_HITTER_SONGS_SQL,
    "evaluate_nb": evaluate.EVALUATE_NB_SQL,
    "evaluate_ar": evaluate.EVALUATE_AR_SQL,
    "evaluate_ar_imported": evaluate.EVALUATE_AR_IMPORTED_SQL,
    "evaluate_cf_thresholded": evaluate.EVALUATE_CF_THRESHOLDED_SQL,
    "rule_threshold_sweep": models.RULE_THRESHOLD_SWEEP_SQL,
    "session_cooccurrence": events.SESSION_COOCCURRENCE_SQL,
    "play_chart_rank": charts.PLAY_CHART_RANK_SQL,
    "concurrent_listeners": concurrency.CONCURRENT_LISTENERS_SQL,
    "plays_rollup": rollup.PLAYS_ROLLUP_SQL,
    "taste_change_feed": changes.TASTE_CHANGE_FEED_SQL,
    "time_ordered_evaluation": evaluation.TIME_ORDERED_EVALUATION_SQL,
    "next_song_evaluation": next_songs.NEXT_SONG_EVALUATION_SQL,
    "popularity_top10": evaluate.POPULARITY_TOP10_SQL,
    "evaluate_popularity": evaluate.EVALUATE_POPULARITY_SQL,
    "hit_metrics": evaluate.HIT_METRICS_SQL,
    "daily_partitioned_triplets": events.DAILY_PARTITIONED_TRIPLETS_SQL,
    "listening_sessions": events.LISTENING_SESSIONS_SQL,
}
