"""From raw documents to training tokens: quality, near-duplicates, source mix, pieces.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and works on all that the step before it kept; :func:`run` writes each
result to the cluster's shared work folder and reads it back as the next
step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.llm import jobs, mixing, pieces, quality, simhash
from tastegraph.llm.stages import written
from tastegraph.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, jobs.fitted_quality(spark, docs, data_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.without_near_duplicates(docs, shingle_size=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source reaches its share of the words."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into piece ids: ``doc_id, source, piece_ids``."""
    return pieces.encode(docs, pieces.read_vocabulary()).select("doc_id", "source", "piece_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
