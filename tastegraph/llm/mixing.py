"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis): in ascending order of the keys, better documents tend
to come first.  A source whose target exceeds its size is repeated in whole
epochs; what then remains of the target is filled in key order up to the
budget.

Only running totals of key ranges are shuffled by source.  The order of single
documents matters only in the one range where a source's budget ends, so no
task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.stages import written

#: Key ranges per unit of the keys' natural logarithm; one holds under 0.3% of a source.
RANGES_PER_UNIT = 128
#: What a quality of zero, less or none counts as, so that such documents come last but can still fill a target.
LEAST_QUALITY = 0.001


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def letter_share(text: Column) -> Column:
    """Share of characters that are not ASCII digits or punctuation, as a plain quality weight from 0.1 to 1."""
    marks = "0123456789!\"#$%&()*+/:;<=>?@[]\\^_`{|}~"
    n = F.char_length(text)
    share = F.char_length(F.translate(text, marks, "")) / F.when(n > 0, n)
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight`` for distinct sources: 1, 2, .. ``cycle``, repeating in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Share the total size over the sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source: ``source, source_size, weight``.  Adds
    ``target``.  What a capped source cannot take goes to the others by
    weight, so there is one level such that every source gets
    ``min(cap, level * weight)``.  With the sources in ascending order of cap
    per weight, the level left over by capping the first ones rises while
    they deserve the cap and falls after that: the level is its maximum.
    Sources without a positive weight get nothing.
    """
    w = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    caps = sizes.select("source", "source_size", w.alias("w"), (F.col("source_size") * max_epochs).alias("cap"))
    order = (F.col("cap") / F.when(F.col("w") > 0, F.col("w"))).asc_nulls_first()
    ranked = Window.orderBy(order, F.col("source"))
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    after = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    usable = F.when(F.col("w") > 0, F.col("cap")).otherwise(0)
    everything = Window.partitionBy()
    levels = caps.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(usable).over(before), F.lit(0)))
        / F.when(F.sum("w").over(after) > 0, F.sum("w").over(after)),
    )
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.select(
        "source", "source_size", F.least(F.col("cap").cast("double"), level * F.col("w")).alias("target")
    )


def _weighted(docs: DataFrame, quality: Column | None, *others: Column) -> DataFrame:
    """``doc_id, source, text`` and a positive ``quality`` of each document, besides ``others``."""
    given = letter_share(F.col("text")) if quality is None else F.greatest(F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(LEAST_QUALITY))
    return docs.select("doc_id", "source", "text", given.alias("quality"), *others)


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with each document's ``size`` in words, its exponential ``key``, and the key's ``range``."""
    name = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    key = -F.log((F.shiftrightunsigned(name, 11) + 0.5) / float(1 << 53)) / F.col("quality")
    sized = docs.withColumns({"size": word_count(F.col("text")), "key": key})
    return sized.withColumn("range", F.floor(F.log("key") * RANGES_PER_UNIT))


def source_plan(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3) -> DataFrame:
    """One row per source of :func:`_drawn` documents: its target, whole epochs, and the last key that fits the rest."""
    rows = docs.select("doc_id", "source", "size", "key", "range")
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    if weights is None:
        weights = cyclic_weights(sizes)
    weighted = (
        sizes.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", "weight")
    )
    targets = source_targets(weighted, max_epochs)
    epochs = F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")))
    targets = written(
        targets.withColumn("epochs", F.coalesce(epochs, F.lit(0))).withColumn(
            "budget", F.col("target") - F.col("epochs") * F.col("source_size")
        ),
        "mix-targets",
    )

    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(by_source), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("range_size") > F.col("budget")))
        .select(F.col("r.source").alias("source"), F.col("range").alias("last_range"), (F.col("budget") - F.col("before")).alias("rest"))
    )
    ends = written(ends, "mix-ends")

    last = (
        rows.alias("d")
        .join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("range") == F.col("last_range")))
        .select("d.source", "doc_id", "key", "size", "rest")
    )
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    taken = last.where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
    cut = written(taken.groupBy("source").agg(F.max(F.struct("key", "doc_id", "size")).alias("last_taken")), "mix-cuts")

    plan = (
        targets.alias("t")
        .join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
        .join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.source", "source_size", "target", "epochs", "budget", "last_range", "last_taken")
    )
    return written(plan, "mix-plan")


def _taken(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` joined with its sources' plan, and ``copies``, the number of times each document is taken."""
    in_last = F.struct("key", "doc_id", "size") <= F.col("last_taken")
    fits = (
        F.col("last_range").isNull()
        | (F.col("range") < F.col("last_range"))
        | ((F.col("range") == F.col("last_range")) & F.coalesce(in_last, F.lit(False)))
    )
    copies = F.col("epochs") + ((F.col("budget") > 0) & fits).cast("int")
    joined = drawn.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.drop(F.col("p.source")).withColumn("copies", copies.cast("long"))


def mix(
    docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 7, quality: Column | None = None
) -> DataFrame:
    """How often each document enters a mix whose sources reach their target sizes.

    ``docs`` has ``doc_id, text, source``; ``weights`` has ``source, weight``
    (default: :func:`cyclic_weights`).  ``quality`` is an expression over
    ``docs``, such as a classifier's score: a document twice as good tends to
    be taken twice as early (default: :func:`letter_share`).  Returns one row per input row:
    ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target``,
    ``copies`` (whole number of times the document is taken) and ``taken``
    (``copies * size``).  The document at which a budget ends is taken when
    that brings the source closer to its target.  Keys come from a hash of
    ``doc_id`` (of the text where there is none) and ``seed``, so reruns agree.  Null sources are one source;
    rows that repeat a ``doc_id`` are counted one by one; documents without
    words take no budget.
    """
    drawn = _drawn(_weighted(docs, quality), seed).drop("text", "quality")
    drawn = written(drawn, "mix-rows")
    taken = _taken(drawn, source_plan(drawn, weights, max_epochs))
    return taken.select("doc_id", "size", "source", "source_size", "target", "copies").withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mixed_documents(
    docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 7, quality: Column | None = None
) -> DataFrame:
    """The rows of ``docs``, each repeated as often as :func:`mix` takes it, columns unchanged.

    Each document is judged where it is, by its own key and its source's
    plan, so the texts are not shuffled.
    """
    drawn = _drawn(_weighted(docs, quality, F.struct("*").alias("row")), seed)
    plan = source_plan(written(drawn.drop("row", "text", "quality"), "mix-rows"), weights, max_epochs)
    copies = F.array_repeat("row", F.col("copies").cast("int"))
    return _taken(drawn, plan).select(F.explode(copies).alias("row")).select("row.*")
