"""SimHash near-duplicates: fingerprints of word shingles, linked by ball hashing.

Two fingerprints that differ in at most ``max_bits`` bits have a common
midpoint within half that distance of both.  So every fingerprint emits the
variants in that ball, the variants are shuffled, and fingerprints that meet
on one are near-duplicates.

A whole 64-bit ball of radius 2 has 2,081 variants.  One of the two 32-bit
halves of a close pair holds at most half of the differing bits, so the balls
are first taken around the halves (33 variants each) and the pairs that meet
are verified on all bits.  Where many fingerprints meet on one half, pairs
would grow with the square of the crowd; its members emit their whole balls
instead, where meeting is proof enough and a link to the smallest fingerprint
of the bucket carries the component.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.stages import plain_line, single_spaced, written
from tastegraph.operators.graph import component_roots

#: Shingles whose bits are summed in 16-bit lanes before the lanes are widened.
LANE_CHUNK_BITS = 14
LANES = 0x0001000100010001


def shingles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, pos, shingle`` for every run of ``size`` words, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A shorter text is one shingle of all its words; a null or
    blank text gives one row without a shingle.
    """
    word = "[^ ]++"
    run = rf"(?<![^ ])(?=({word}(?: {word}){{{size - 1}}}|\A{word}(?: {word})*\z))"
    return (
        docs.select("doc_id", plain_line(F.col("text")).alias("line"))
        .select("doc_id", single_spaced(F.col("line")).alias("line"))
        .select("doc_id", F.posexplode_outer(F.regexp_extract_all("line", F.lit(run), F.lit(1))).alias("pos", "shingle"))
    )


def fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """``doc_id, fp``: the 64-bit SimHash of each document's word shingles.

    A bit is set when more than half of the shingle hashes (XXH64, seed 42)
    have it set; a text without words gives zero.  Rows that share a
    ``doc_id`` are one document made of all their texts.
    """
    hashed = shingles(docs, shingle_size).select(
        "doc_id",
        F.shiftright("pos", LANE_CHUNK_BITS).alias("chunk"),
        F.when(F.col("shingle").isNotNull(), F.xxhash64("shingle")).alias("h"),
    )
    lanes = hashed.groupBy("doc_id", "chunk").agg(
        F.count("h").alias("n"),
        *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(LANES))).alias(f"s{k}") for k in range(16)],
    )
    counts = lanes.groupBy("doc_id").agg(
        F.sum("n").alias("n"),
        *[
            F.sum(F.shiftrightunsigned(f"s{bit % 16}", bit // 16 * 16).bitwiseAND(F.lit(0xFFFF))).alias(f"b{bit}")
            for bit in range(64)
        ],
    )
    fp = F.lit(0).cast("long")
    for bit in range(64):
        value = 1 << bit if bit < 63 else -(1 << 63)
        fp = fp.bitwiseOR(F.when(F.col(f"b{bit}") * 2 > F.col("n"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return counts.select("doc_id", fp.alias("fp"))


def ball(bits: int, radius: int) -> list[int]:
    """All masks over ``bits`` bits with at most ``radius`` bits set, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _variants(fps: DataFrame, value: Column, masks: list[int]) -> DataFrame:
    each = F.explode(F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>"))
    return fps.select("fp", value.alias("value"), each.alias("mask")).select(
        F.col("value").bitwiseXOR(F.col("mask")).alias("variant"), "fp"
    )


def _whole_ball_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``fps`` by whole-fingerprint balls: each to one fingerprint of every bucket it is in.

    For an odd distance, only one of a close pair reaches their meeting point
    within the smaller half of it.  The bucket's smallest such fingerprint is
    close to all others there, so every link is within ``max_bits``.
    """
    near = F.bit_count(F.col("variant").bitwiseXOR(F.col("fp"))) <= max_bits // 2
    cast = _variants(fps, F.col("fp"), ball(64, (max_bits + 1) // 2))
    first = cast.groupBy("variant").agg(F.min(F.when(near, F.col("fp"))).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where((F.col("n") > 1) & F.col("first").isNotNull()).select("variant", "first")
    return cast.join(first, "variant").select(F.col("first").alias("src"), F.col("fp").alias("dst")).where("src != dst")


def _half(fp: Column, high: bool) -> Column:
    return F.shiftrightunsigned(fp, 32) if high else fp.bitwiseAND(F.lit(0xFFFFFFFF))


def _first_meeting(a: Column, b: Column) -> Column:
    """The smallest of the halfway values between two halves that are at most two bits apart."""
    apart = a.bitwiseXOR(b)
    lowest = F.when(F.bit_count(apart) == 2, apart.bitwiseAND(-apart)).otherwise(F.lit(0).cast("long"))
    return F.least(a.bitwiseXOR(lowest), b.bitwiseXOR(lowest))


def links(fps: DataFrame, max_bits: int = 4, crowd: int = 4096) -> DataFrame:
    """Links ``src, dst`` that connect every two distinct ``fp`` at most ``max_bits`` bits apart.

    ``max_bits`` is at most 5, so that one half of a pair is at most two bits
    apart.  Pairs are linked directly or through fingerprints that are
    themselves that close, so the components are exact.  ``crowd`` decides
    only which of two exact ways finds them: buckets of up to that many
    fingerprints compare their pairs, larger ones use whole balls.
    """
    if max_bits > 5:
        raise ValueError("max_bits must be at most 5")
    masks = ball(32, 1)
    sides = []
    for high in (True, False):
        cast = _variants(fps, _half(F.col("fp"), high), masks)
        sides.append(cast.withColumn("high", F.lit(high)))
    cast = sides[0].union(sides[1])
    bucket = ["high", "variant"]
    met = cast.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = written(cast.join(met.hint("merge"), bucket), "simhash-buckets")
    few = met.where(F.col("n") <= crowd)
    # A pair can meet on several variants and in both halves; it is compared on the first of them only.
    first = F.when(
        F.col("a.high"), F.col("a.variant") == _first_meeting(_half(F.col("a.fp"), True), _half(F.col("b.fp"), True))
    ).otherwise(
        (F.bit_count(_half(F.col("a.fp").bitwiseXOR(F.col("b.fp")), True)) > 2)
        & (F.col("a.variant") == _first_meeting(_half(F.col("a.fp"), False), _half(F.col("b.fp"), False)))
    )
    close = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    same = (F.col("a.high") == F.col("b.high")) & (F.col("a.variant") == F.col("b.variant"))
    pairs = (
        few.alias("a")
        .join(few.alias("b"), same & (F.col("a.fp") < F.col("b.fp")) & close & first)
        .select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
    )
    crowded = met.where(F.col("n") > crowd).select("fp").distinct()
    if crowded.isEmpty():
        return pairs
    return pairs.union(_whole_ball_links(crowded, max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_size: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per ``doc_id``: ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Equal
    fingerprints, those of empty texts included, are always linked.
    """
    prints = written(fingerprints(docs, shingle_size), "simhash-fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = component_roots(links(classes.select("fp"), max_bits))
    # All these tables grow with the corpus, so none is broadcast through the driver.
    grouped = classes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    answer = grouped.join(smallest.hint("merge"), "component").select("fp", "component_id")
    return prints.join(answer.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_size: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the smallest ``doc_id``, columns unchanged.

    Every text is judged on its own, also where rows share a ``doc_id`` or
    have none; a row without one is kept only if its whole group has none.
    """
    key = F.col("doc_id")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Equal texts under one id are reduced to one row, so that the id and the text's hash name a single row.
        docs = written(docs.dropDuplicates(["doc_id", "text"]), "simhash-rows")
        key = F.struct(key.isNull().alias("unnamed"), key, F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_size, max_bits)
    kept = written(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")), "simhash-kept")
    # The list of kept documents grows with the corpus, so it is never broadcast.
    return docs.join(kept.hint("merge"), key.eqNullSafe(F.col("kept")), "left_semi")
