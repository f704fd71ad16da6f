"""Document lengths in flat token files that carry no index.

A token file is one run of fixed-width ids in which a separator id ends each
document.  The files are read as numbered blocks that cut documents anywhere.
Every block is searched for separators at once; running totals over the
blocks of a file then say where each block starts and which separator came
before it, which joins the documents that blocks cut apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegraph.llm.stages import written


#: What one task reads of the token files, in bytes.
TASK_BYTES = 64 << 20


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """``file, block, tokens`` of the binary files under ``path``, in blocks of ``block_bytes``.

    Files of any size in a file system that all workers share are read block
    by block, many tasks to a file.  From other stores Spark reads each file
    whole, so there files must stay below 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    first = F.lit(0).cast("long")
    starts = F.posexplode(F.sequence(first, F.greatest(F.col("length") - 1, first), F.lit(block_bytes).cast("long"))).alias("block", "start")
    stores = files.groupBy(F.startswith("path", F.lit("file:")).alias("shared")).agg(F.sum("length").alias("n")).collect()
    if not all(store.shared for store in stores):
        blocks = files.select(F.col("path").alias("file"), "content", starts)
        part = F.expr(f"substring(content, int(start) + 1, {block_bytes})")
        return blocks.select("file", F.col("block").cast("long").alias("block"), part.alias("tokens"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with open(row["file"].removeprefix("file:"), "rb") as tokens:
                    tokens.seek(row["start"])
                    part = tokens.read(block_bytes)
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": pa.array([row["block"]], pa.int64()), "tokens": pa.array([part], pa.binary())})

    tasks = max(spark.sparkContext.defaultParallelism, sum(store.n for store in stores) // TASK_BYTES + 1)
    blocks = files.select(F.col("path").alias("file"), starts).repartition(tasks)
    return blocks.mapInArrow(read, "file string, block long, tokens binary")


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document: ``file, doc_no`` (from 0), ``start`` and ``n_tokens``, without the separator.

    ``blocks`` has ``file, block, tokens``: consecutive parts of each file in
    the order of ``block``, little-endian unsigned ids of ``width`` bytes.
    Tokens after a file's last separator are one more document.  Two
    separators in a row enclose an empty document; null or empty blocks hold
    nothing.
    """
    kind = f"<u{width}"

    @F.arrow_udf("struct<n:long,ends:array<int>>")
    def scan(parts: pa.Array) -> pa.Array:
        ids = [np.frombuffer(part.as_py() or b"", kind) for part in parts]
        ends = [np.flatnonzero(x == separator).astype("int32") for x in ids]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ends])]).astype("int32")
        flat = np.concatenate([np.zeros(0, "int32"), *ends])
        found = pa.ListArray.from_arrays(offsets, flat)
        return pa.StructArray.from_arrays([pa.array([len(x) for x in ids], pa.int64()), found], ["n", "ends"])

    scanned = written(blocks.select("file", "block", scan("tokens").alias("s")).select("file", "block", "s.*"), "token-scan")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = scanned.select("file", "block", "n", F.size("ends").alias("found"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    placed = placed.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = placed.select(
        "file",
        "block",
        "base",
        (F.col("base") + F.col("n")).alias("upto"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("first_no"),
        (F.coalesce(F.max(F.col("base") + F.col("last")).over(earlier), F.lit(-1)) + 1).alias("open_start"),
        (F.coalesce(F.sum("found").over(earlier), F.lit(0)) + F.col("found")).alias("next_no"),
        F.greatest(F.max(F.col("base") + F.col("last")).over(earlier), F.col("base") + F.col("last")).alias("last_end"),
    )
    placed = written(placed, "token-blocks")
    # Each separator closes the document that began after the separator before it.
    begun = F.concat(
        F.array(F.col("open_start") - F.col("base")), F.transform("ends", lambda end: end.cast("long") + 1)
    )
    closed = (
        scanned.where(F.size("ends") > 0)
        .join(placed, ["file", "block"])
        .select("file", "base", "first_no", F.posexplode(F.arrays_zip("ends", F.slice(begun, 1, F.size("ends")).alias("begun"))).alias("i", "d"))
        .select(
            "file",
            (F.col("first_no") + F.col("i")).alias("doc_no"),
            (F.col("base") + F.col("d.begun")).alias("start"),
            (F.col("d.ends") - F.col("d.begun")).alias("n_tokens"),
        )
    )
    files = placed.groupBy("file").agg(F.max("upto").alias("n"), F.max("next_no").alias("doc_no"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("start"))
    rest = files.where(F.col("n") > F.col("start")).select("file", "doc_no", "start", (F.col("n") - F.col("start")).alias("n_tokens"))
    return closed.union(rest)
