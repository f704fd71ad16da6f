"""Quality rules: counts of repetition and symbols, and bands for how well a text compresses.

Text that says the same over and over compresses far better than prose, and
encoded or random characters hardly compress at all.  What is usual depends
on the length, so every band of lengths has its own limits.  They are applied
to the whole text and to chunks of fixed size, which find a long passage of
junk inside an otherwise usual document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length in bytes from which a band holds, and the least and greatest usual ratio of compressed to plain bytes.
#: Below the first band the header and the lack of context say more than the text, so nothing is judged.
BANDS = (
    (200, 0.30, 1.00),
    (500, 0.27, 0.90),
    (1_000, 0.24, 0.80),
    (4_000, 0.20, 0.72),
    (16_000, 0.17, 0.66),
    (64_000, 0.15, 0.62),
)
CHUNK_BYTES = 4096
#: A text is rejected when more than this share of its chunks lies outside their band.
OFF_CHUNKS = 0.25
LEVEL = 3
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Bytes of text whose words are counted at once; a longer text is counted by itself.
SLICE_BYTES = 4 << 20

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_off_chunks long, in_band boolean"
)


def repeated_words(words: np.ndarray, owner: np.ndarray, n_owners: int, window: int = WINDOW) -> np.ndarray:
    """How many words of each text stand in a window of ``window`` words that the text holds twice or more.

    ``words`` are word numbers in order, ``owner`` the text of each.  Windows
    get exact numbers by pairing the numbers of their halves, so ``window``
    has to be a power of two.
    """
    names, width = pd.factorize(owner.astype("int64") * (words.max(initial=0) + 1) + words)[0], 1
    while width < window and len(names) > width:
        names = pd.factorize(names[:-width] * (names.max() + 1) + names[width:])[0]
        width *= 2
    if width < window:
        return np.zeros(n_owners, "int64")
    twice = (np.bincount(names)[names] > 1) & (owner[: len(names)] == owner[window - 1 :])
    edges = np.zeros(len(words) + 1, "int64")
    edges[: len(names)] += twice
    edges[window:] -= twice
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=n_owners)


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words, and words in repeated windows, of every text."""
    split = pc.ascii_split_whitespace(texts)
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "")
    flat, owner = flat.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    ids = flat.dictionary_encode().indices.to_numpy()
    return np.bincount(owner, minlength=len(texts)), repeated_words(ids, owner, len(texts))


def _repeated_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _usual(ratio: float, size: int, bands) -> bool:
    limits = [(low, high) for least, low, high in bands if size >= least]
    return not limits or limits[-1][0] <= ratio <= limits[-1][1]


def compression(text: bytes, packer: zstandard.ZstdCompressor, bands=BANDS, chunk_bytes: int = CHUNK_BYTES):
    """Ratio of the whole text, its number of chunks, how many lie outside their band, and the verdict.

    A last chunk shorter than half the size belongs to the one before it.
    """
    if not text:
        return None, 0, 0, True
    ratio = len(packer.compress(text)) / len(text)
    n = max(1, round(len(text) / chunk_bytes))
    if n == 1:
        usual = _usual(ratio, len(text), bands)
        return ratio, 1, int(not usual), usual
    off, view = 0, memoryview(text)
    for i in range(n):
        chunk = view[i * chunk_bytes : (i + 1) * chunk_bytes if i < n - 1 else len(text)]
        off += not _usual(len(packer.compress(chunk)) / len(chunk), len(chunk), bands)
    return ratio, n, off, _usual(ratio, len(text), bands) and off <= OFF_CHUNKS * n


def measures(text: Column, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """The counts and the compression verdict of a text as one struct (:data:`MEASURES`); null counts as empty."""

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measured(texts: pa.Array) -> pa.Array:
        packer, rows = zstandard.ZstdCompressor(level=LEVEL), []
        texts = texts.cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = texts[start:end]
            words, repeated = _word_counts(part)
            for value, n, again in zip(part, words.tolist(), repeated.tolist(), strict=True):
                plain = value.as_py()
                rows.append(
                    (
                        n,
                        len(plain) - sum(map(plain.count, SPACES)),
                        sum(map(plain.count, SYMBOLS)),
                        _repeated_lines(plain),
                        again,
                        *compression(plain.encode(), packer, bands, chunk_bytes),
                    )
                )
        fields = [field.split() for field in MEASURES.split(", ")]
        kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
        arrays = [pa.array(list(c), kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
        return pa.StructArray.from_arrays(arrays, [name for name, _ in fields])

    return measured(F.coalesce(text, F.lit("")))


def base_failed(m: Column) -> Column:
    """True for texts of too few words, or with too many of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def report(docs: DataFrame) -> DataFrame:
    """``doc_id``, all :data:`MEASURES`, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null text counts as empty, has no ratio and fails for its lack of
    words.  Rows with a null or repeated id are judged one by one; other
    columns of ``docs`` are not used.
    """
    m = F.col("m")
    judged = docs.select("doc_id", measures(F.col("text")).alias("m"))
    failed = base_failed(m)
    return judged.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & m["in_band"]).alias("kept"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns, whatever those are called."""
    m = measures(F.col("text"))
    return docs.where(~base_failed(m) & m["in_band"])
