"""One job per operator, ``(spark, data_dir) -> DataFrame``, over the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm import compression, licences, mixing, pieces, quality, simhash, vectors, webtext
from tastegraph.tables import read_table


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions of every document: phrase places, labels and the strongest confidence."""
    return licences.licence_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them restores the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_checked(docs, pieces.read_vocabulary())
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "restored", "piece_ids")


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fitted_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.RuleEnsemble:
    """The quality model learned from the labels outside the held-out third."""
    return quality.fit(docs, read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, with the held-out third marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.classify(docs, fitted_quality(spark, docs, data_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of 4 words, up to 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_size=4, max_bits=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector, components scaled to 1/1024."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(finite, scaled).alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_query")
    )
    return vectors.top_k_search(rows, k=10).withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = webtext.main_texts(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition of every document, and whether the quality rules keep it."""
    return compression.report(read_table(spark, data_dir, "documents"))
