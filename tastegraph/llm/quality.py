"""Quality classification by a sparse ensemble of readable rules.

Shallow trees are grown over plain statistics of each text.  Every path from
a root is one conjunctive rule ("marks > 0.12 and distinct_words <= 0.4"); a
lasso-penalised logistic regression keeps the few rules that carry weight,
and those are compiled into a Spark column expression, so that scoring a
corpus needs neither Python nor the fitted trees.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.stages import UPPER, bound, written

MARKS = "!\"#$%&()*+/:;<=>?@[]\\^_`{|}~"

Condition = tuple[str, bool, float]


STATISTICS = ["log_chars", "marks", "bars", "capitals", "distinct_words", "word_chars"]


def statistics(text: Column) -> Column:
    """A struct of the :data:`STATISTICS` of ``text``; null counts as empty and has zero everywhere.

    Marks, bars and capitals are shares of all characters, distinct words a
    share of all words, which spaces separate.
    """
    text = F.coalesce(text, F.lit(""))
    chars = F.char_length(text)
    share = lambda drop: (chars - F.char_length(F.translate(text, drop, ""))) / F.greatest(chars, F.lit(1))
    return F.struct(
        F.log1p(chars.cast("double")).alias("log_chars"),
        share(MARKS).alias("marks"),
        share("|").alias("bars"),
        share(UPPER).alias("capitals"),
        bound(F.split(text, " "), lambda words: F.size(F.array_distinct(words)) / F.size(words)).alias("distinct_words"),
        (chars / (chars - F.char_length(F.replace(text, F.lit(" "), F.lit(""))) + 1)).alias("word_chars"),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctive rules over :data:`STATISTICS` and an intercept."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is good, as one column expression."""

        def chance(stats: Column) -> Column:
            margin = F.lit(self.intercept)
            for conditions, weight in self.rules:
                margin += F.when(_holds(conditions, stats), F.lit(weight)).otherwise(F.lit(0.0))
            return 1 / (1 + F.exp(-margin))

        return bound(statistics(text), chance)


def _holds(conditions: tuple[Condition, ...], stats: Column) -> Column:
    held = F.lit(True)
    for name, above, threshold in conditions:
        held &= (stats[name] > threshold) if above else (stats[name] <= threshold)
    return held


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """The conditions on the way to every node of the trees that ``toDebugString`` describes."""
    paths: dict[tuple[Condition, ...], None] = {}
    trail: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(step[1])
            trail = [x for x in trail if x[0] < depth]
            trail.append((depth, (STATISTICS[int(step[2])], step[3] == ">", float(step[4]))))
            paths[tuple(sorted({condition for _, condition in trail}))] = None
    return list(paths)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, penalty: float = 0.001) -> RuleEnsemble:
    """Learn the rules from ``labels(doc_id, quality)``, 1 for good texts and 0 for others.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id, so that a rerun learns the same.  Null labels are ignored.
    Without both kinds of labels the result has no rules and scores every
    text with the labels' smoothed share of good ones.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = written(known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows), "quality-labels")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = written(rows.select("label", statistics(F.col("text")).alias("stats")), "quality-statistics")
    n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble(log((good + 1) / (n - good + 1)), ())
    rows = rows.coalesce(max(1, n // 5_000))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=3, featureSubsetStrategy="3", subsamplingRate=0.7, seed=5)
    paths = tree_paths(forest.fit(vectors).toDebugString)
    if not paths:
        return RuleEnsemble(log((good + 1) / (n - good + 1)), ())
    held = rows.select("label", F.array(*[_holds(path, F.col("stats")).cast("double") for path in paths]).alias("held"))
    held = written(held, "quality-rules").select("label", array_to_vector("held").alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    held.unpersist()
    weights = [(path, float(weight)) for path, weight in zip(paths, lasso.coefficients, strict=True) if weight]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))


def classify(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id, score, predicted`` for every row: the chance of a good text, and 1 from 0.5 on.

    Only the text is looked at.  Empty and null texts get a score too;
    repeated rows are scored one by one.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """The rows of ``docs`` that the model accepts, columns unchanged."""
    return docs.where(model.score(F.col("text")) >= 0.5)
