"""Approximate counts: distinct listeners, quantiles, heavy hitters, MinHash.

These trade a bounded error for much less state: HyperLogLog sketches of at
most a few kilobytes per group instead of a set of user ids, quantile summaries
instead of sorted play counts, and MinHash signatures instead of the full
song-pair table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.exact import at_least_share
from tastegraph.operators.pairs import cooccurrence_users, user_song_counts

LISTENER_LG_K = 14  # 2^14 registers: listener estimates within about 0.8% (one standard deviation)
TOTAL_RSD = 0.005  # and of the global user sketch


def approx_item_listeners(taste: DataFrame, lg_k: int = LISTENER_LG_K) -> DataFrame:
    """Estimated distinct non-NULL listeners per song.

    The sketch of a song with few listeners lists just these and stays small,
    which matters as most songs are rarely played.
    """
    return (
        taste.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_listeners_est"))
    )


def approx_total_users(taste: DataFrame, rsd: float = TOTAL_RSD) -> DataFrame:
    """Estimated distinct non-NULL users, one row."""
    return taste.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))


def approx_play_count_quantiles(taste: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per song, approximate median and 90th percentile of its play counts.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most ``n / accuracy``; ``n_counts`` is exact.
    """
    rows = taste.where(F.col("song_id").isNotNull() & F.col("play_count").isNotNull())
    q = F.percentile_approx("play_count", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n_counts"), q.alias("_q"))
        .select(
            "song_id",
            "n_counts",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Songs holding at least ``min_share`` of all (deduplicated) events.

    Spark's grouped count with map-side combining already keeps only one
    partial count per song and task, so the counts here are exact; the
    estimate columns simply carry no error.  Events without a song count in
    the total but are never returned.
    """
    total = events.agg(F.count(F.lit(1))).scalar()
    plays = events.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return (
        plays.where(F.col("song_id").isNotNull())
        .where(at_least_share("plays", min_share, total))
        .select(
            "song_id",
            F.col("plays").cast("double").alias("plays_est"),
            (F.col("plays").cast("double") / total).alias("share_est"),
        )
    )


def minhash_signatures(listens: DataFrame, n_bands: int, rows_per_band: int, seed: int = 7) -> DataFrame:
    """Per song and band, a hash of its MinHash values in that band.

    A song's signature holds, for each of ``n_bands * rows_per_band`` hash
    functions, the minimum over its listeners: one aggregation with that many
    minimums, which Spark combines in every map task.
    """
    n_hashes = n_bands * rows_per_band
    smallest = [F.min(F.xxhash64(F.lit(seed), F.lit(i), F.col("user_id"))).alias(f"h{i}") for i in range(n_hashes)]
    bands = [F.xxhash64(*(f"h{i}" for i in range(b, b + rows_per_band))) for b in range(0, n_hashes, rows_per_band)]
    return listens.groupBy("song_id").agg(*smallest).select("song_id", F.posexplode(F.array(*bands)).alias("band", "bucket"))


def minhash_similar_songs(
    taste: DataFrame,
    min_listeners: int = 5,
    threshold: float = 0.5,
    n_bands: int = 40,
    rows_per_band: int = 3,
) -> DataFrame:
    """Song pairs with listener-set Jaccard at least ``threshold``, found by MinHash LSH.

    Songs with equal signatures in some band become candidates; each
    candidate's exact Jaccard is then counted from the listening rows, so
    every returned value is true and only a few true pairs can be missed.
    With 40 bands of 3 hashes a pair at Jaccard 0.5 is a candidate with
    probability 1 - (1 - 0.5^3)^40 > 0.99.
    """
    listens = user_song_counts(taste).select("user_id", "song_id")
    sizes = listens.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = sizes.where(F.col("n") >= min_listeners)
    kept = listens.join(frequent.select("song_id"), "song_id", "left_semi")
    sig = minhash_signatures(kept, n_bands, rows_per_band)
    a = sig.select(F.col("song_id").alias("song_a"), "band", "bucket")
    b = sig.select(F.col("song_id").alias("song_b"), "band", "bucket")
    candidates = (
        a.join(b, ["band", "bucket"]).where(F.col("song_a") < F.col("song_b"))
        .select("song_a", "song_b").distinct()
    )
    la = kept.select(F.col("song_id").alias("song_a"), "user_id")
    lb = kept.select(F.col("song_id").alias("song_b"), "user_id")
    shared = (
        candidates.join(la, "song_a")
        .join(lb, ["song_b", "user_id"])
        .groupBy("song_a", "song_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    na = frequent.select(F.col("song_id").alias("song_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("song_id").alias("song_b"), F.col("n").alias("n_b"))
    scored = shared.join(na, "song_a").join(nb, "song_b").withColumn(
        "jaccard",
        F.col("shared").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("shared")).cast("double"),
    )
    return scored.where(F.col("jaccard") >= threshold).select("song_a", "song_b", "jaccard")


def sampled_cooccurrence_estimate(
    taste: DataFrame, fraction: float = 0.1, seed: int = 42, min_count: int = 1
) -> DataFrame:
    """Shared-listener pair counts estimated from a user sample, scaled up.

    Users are kept by a seeded hash with probability ``fraction``; the pair
    counts of the sample divided by ``fraction`` estimate the full counts
    (Horvitz-Thompson) at about ``fraction`` of the pair work, since every
    sampled user's pairs are kept whole.  Also reports the sampled count,
    whose square root gives the estimate's relative error.
    """
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id")), 1, 8), 16, 10)
    sample = taste.where(h.cast("bigint") < F.lit(int(fraction * 2**32)))
    pairs = cooccurrence_users(sample)
    return pairs.where(F.col("co_count") >= min_count).select(
        "driver_id",
        "also_id",
        F.col("co_count").alias("sampled_count"),
        (F.col("co_count") / F.lit(fraction)).alias("co_count_est"),
    )


# SQL statement of the exact heavy-hitter list, over a view ``play_events``.
HEAVY_HITTER_SONGS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_no
                          FROM play_events) WHERE copy_no = 1),
t AS (SELECT count(*) AS n FROM e),
p AS (SELECT song_id, count(*) AS c FROM e GROUP BY 1)
SELECT song_id, CAST(c AS DOUBLE) AS plays_est, c / t.n AS share_est
FROM p CROSS JOIN t WHERE song_id IS NOT NULL AND c * 100 >= t.n
"""
