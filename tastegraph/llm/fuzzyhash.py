"""Document fingerprints that survive edits: context-triggered piecewise hashing.

A rolling hash over the last seven bytes decides where a text is cut, so an
edit moves only the cuts beside it.  Each chunk becomes one letter where it
first occurs; the letters in order are the signature.  The block size, 3 times
a power of two, sets how rare cuts are; it is the smallest that gives fewer
than 64 different chunks, so that a passage repeated many times is described
as finely as one that stands once.  The signature at twice that size is kept
too, so that texts of somewhat different length can be compared.  Likeness is one minus the edit distance
of two signatures of the same block size over the longer one's length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tastegraph.llm.stages import bound

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", "uint8")
WINDOW, SMALLEST_BLOCK, MOST_CHUNKS = 7, 3, 64
_ROLL, _STEP, _MIX = 0x01000193, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the chunk hash's multiplier and of its inverse modulo 2**64."""
    size = 1 << bits
    ups, downs = np.full(size, _STEP, "uint64"), np.full(size, pow(_STEP, -1, 1 << 64), "uint64")
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype="uint64"), np.cumprod(downs, dtype="uint64")


def _chunks(sums: np.ndarray, cuts: np.ndarray, downs: np.ndarray) -> np.ndarray:
    """Hashes of the different chunks that end at ``cuts`` or at the end of the text, by first occurrence."""
    ends = np.append(cuts + 1, len(sums) - 1)
    starts = np.concatenate([[0], ends[:-1]])
    kept = ends > starts
    chunks = (sums[ends[kept]] - sums[starts[kept]]) * downs[starts[kept]] * np.uint64(_MIX)
    return chunks[np.sort(np.unique(chunks, return_index=True)[1])]


def _signature(chunks: np.ndarray) -> str:
    return LETTERS[(chunks >> np.uint64(58)).astype("intp")].tobytes().decode()


def fuzzy_hash(text: str) -> str:
    """``block size:signature:signature at twice the block size`` of the whole text; ``3::`` for an empty one."""
    data = np.frombuffer(text.encode(), "uint8")
    if not len(data):
        return f"{SMALLEST_BLOCK}::"
    wide = data.astype("uint32") + np.uint32(1)
    rolled, factor = wide.copy(), 1
    for back in range(1, min(WINDOW, len(data))):
        factor = factor * _ROLL & 0xFFFFFFFF
        rolled[back:] += wide[:-back] * np.uint32(factor)
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    rolled ^= rolled >> np.uint32(13)
    ups, downs = _powers(max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(wide * ups[: len(data)], out=sums[1:])

    def finer(cuts: np.ndarray, block: int) -> np.ndarray:
        return cuts[rolled[cuts] % block == block - 1]

    block = SMALLEST_BLOCK
    levels = [np.flatnonzero(rolled % SMALLEST_BLOCK == SMALLEST_BLOCK - 1)]
    while len(levels[-1]) >= MOST_CHUNKS:
        block *= 2
        levels.append(finer(levels[-1], block))
    cuts = levels.pop()
    chunks, wider = _chunks(sums, cuts, downs), _chunks(sums, finer(cuts, 2 * block), downs)
    # Cuts inside a repeated passage vanish all at once, so smaller blocks may have few different chunks as well.
    while levels and len(closer := _chunks(sums, levels.pop(), downs)) <= MOST_CHUNKS:
        block, chunks, wider = block // 2, closer, chunks
    return f"{block}:{_signature(chunks)}:{_signature(wider)}"


@F.arrow_udf(StringType())
def _hashes(texts: pa.Array) -> pa.Array:
    return pa.array((fuzzy_hash(text.as_py() or "") for text in texts), pa.string())


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` in column ``name``; null counts as empty."""
    return docs.withColumn(name, _hashes(text))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how alike two fingerprints are; 0 where their block sizes are not compatible.

    Equal fingerprints, also those of empty texts, give 1; null gives null.
    """

    def alike(a: Column, b: Column) -> Column:
        longest = F.greatest(F.char_length(a), F.char_length(b))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(a, b) / longest)

    def compare(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        size_a, size_b = F.get(a, F.lit(0)).cast("long"), F.get(b, F.lit(0)).cast("long")
        part = lambda x, i: F.get(x, F.lit(i))
        return (
            F.when(size_a == size_b, F.greatest(alike(part(a, 1), part(b, 1)), alike(part(a, 2), part(b, 2))))
            .when(size_a == size_b * 2, alike(part(a, 1), part(b, 2)))
            .when(size_b == size_a * 2, alike(part(a, 2), part(b, 1)))
            .when(size_a.isNotNull() & size_b.isNotNull(), 0.0)
        )

    unlike = bound(F.struct(F.split(one, ":").alias("a"), F.split(other, ":").alias("b")), compare)
    return F.when(one == other, 1.0).otherwise(unlike)
