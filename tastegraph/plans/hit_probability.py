"""How likely a listener takes up each song that the models suggest, learned from earlier hits."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators import split
from tastegraph.operators.counts import item_listeners
from tastegraph.plans.models import all_models
from tastegraph.sources.stage import StageStore


def user_groups(taste: DataFrame, seed: int = 42) -> DataFrame:
    """Every listener with their part: about 80% ``modelling``, 10% ``fitting``, 10% ``testing``."""
    tenth = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(10))
    part = F.when(tenth < 8, "modelling").when(tenth == 8, "fitting").otherwise("testing")
    return taste.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("part", part)


def suggestions(seeds: DataFrame, lists: dict[str, DataFrame], listeners: DataFrame) -> DataFrame:
    """``user_id, also_id`` and figures for every song on a list of one of the user's seeds, seeds left out.

    Per model: on how many of the seeds' lists the song is, and the sum of
    ``1 / rank`` over them; also the number of the user's seeds and the song's
    listeners.  All are logarithms of one more than the figure.  The lists are
    merged per pair of songs first, so each seed is expanded once.
    """
    places = None
    for model, top in lists.items():
        ranks = [F.col("rank") if name == model else F.lit(None).cast("int") for name in lists]
        part = top.select("driver_id", "also_id", *[rank.alias(name) for name, rank in zip(lists, ranks)])
        places = part if places is None else places.unionByName(part)
    places = places.groupBy("driver_id", "also_id").agg(*[F.min(name).alias(name) for name in lists])
    figures = [F.count(name).alias(f"{name}_lists") for name in lists]
    figures += [F.coalesce(F.sum(1 / F.col(name)), F.lit(0.0)).alias(f"{name}_places") for name in lists]
    own = seeds.select("user_id", "song_id")
    found = (
        own.withColumnRenamed("song_id", "driver_id")
        .join(places, "driver_id")
        .groupBy("user_id", "also_id")
        .agg(*figures)
        .join(own.withColumnRenamed("song_id", "also_id"), ["user_id", "also_id"], "left_anti")
        .join(own.groupBy("user_id").agg(F.count(F.lit(1)).alias("seeds")), "user_id")
        .join(listeners.select(F.col("item_id").alias("also_id"), F.col("n_listeners").alias("listeners")), "also_id", "left")
        .fillna(0, ["listeners"])
    )
    known = [name for name in found.columns if name not in ("user_id", "also_id")]
    return found.select("user_id", "also_id", *[F.log1p(name).alias(name) for name in known])


def learned_hit_probability(taste: DataFrame, store: StageStore, k: int = 10) -> DataFrame:
    """Each suggestion for the testing listeners, whether it was a hit, and its learned probability.

    All three models are built on the modelling listeners.  A logistic model
    then learns from the fitting listeners which of their suggestions were
    among the songs held back from them; the songs held back from testing
    listeners serve only to fill ``was_hit``.  One made-up hit and one
    made-up miss join the fitting rows, so that a fit exists for any number
    of them.  Groups, halves, lists and the learned model are stored.
    """
    groups = store.save(user_groups(taste), "user_groups")
    rows = taste.join(groups, "user_id")
    modelling = rows.where("part = 'modelling'").select("user_id", "song_id", "play_count")
    numbered = split.number_history(rows.where("part != 'modelling'"))
    seeds = store.save(split.seed_half(numbered), "seed_half")
    targets = store.save(split.target_half(numbered), "target_half")

    built = all_models(modelling, store, k)
    lists = {name: store.save(top, f"{name}_top{k}") for name, top in built.items()}
    hits = targets.select("user_id", F.col("song_id").alias("also_id"), F.lit(1).alias("was_hit"))
    candidates = (
        suggestions(seeds, lists, item_listeners(modelling))
        .join(hits, ["user_id", "also_id"], "left")
        .fillna(0, ["was_hit"])
        .join(groups, "user_id")
    )
    candidates = store.save(candidates, "suggestions")

    figures = [name for name in candidates.columns if name not in ("user_id", "also_id", "was_hit", "part")]
    fitting = candidates.where("part = 'fitting'").select("was_hit", *figures)
    made_up = taste.sparkSession.range(2).select(F.col("id").cast("int").alias("was_hit"), *[F.lit(0.0).alias(f) for f in figures])
    learner = LogisticRegression(labelCol="was_hit", regParam=0.001, maxIter=50)
    learned = Pipeline(stages=[VectorAssembler(inputCols=figures, outputCol="features"), learner]).fit(fitting.unionByName(made_up))
    learned.write().save(f"{store.location}/hit_model")
    scored = learned.transform(candidates.where("part = 'testing'"))
    # Rounding must not turn a probability into certainty.
    p_hit = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), vector_to_array("probability")[1]))
    return store.save(scored.select("user_id", "also_id", "was_hit", p_hit.alias("p_hit")), "hit_probabilities")
