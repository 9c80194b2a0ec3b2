"""Corpus jobs over a folder of tables, each applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgraph.llm.box_trees import largest_products
from floorgraph.llm.license_scan import license_notices
from floorgraph.llm.near_duplicates import Banding, near_duplicates, saved
from floorgraph.llm.paragraph_dedup import repeated_text
from floorgraph.llm.posting_lists import nearest_by_cosine
from floorgraph.llm.quality_scores import document_statistics, quality, train_scorer
from floorgraph.llm.sequence_packing import REMEMBERED_WORDS, packed, token_pieces
from floorgraph.llm.source_mix import mix_sources
from floorgraph.llm.toxic_spans import examples, toxicity, train_tagger
from floorgraph.llm.url_filter import judge_urls

#: Hosts and paths that are allowed or blocked whatever the rest of the url says.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Weights of the sources in code-point order, repeating, and the size of the mix against all documents.
MIX_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours by cosine of every fiftieth embedding, found in posting lists."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending character spans of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity(docs, train_tagger(*examples(docs, labels)))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def repeated_document_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that nearly equal one of an earlier document, and long passages equal to a part of one."""
    return repeated_text(_table(spark, folder, "documents")).drop("text_hash")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with the passage and its similarity to the template."""
    return license_notices(_table(spark, folder, "documents"))


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others, exactly."""
    vectors = _table(spark, folder, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 80% equal four-word shingles; the smallest id of each group is kept."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, Banding(words=4)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_sources(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE).drop("text_hash")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096 tokens."""
    return packed(token_digests(_table(spark, folder, "documents")))


def token_digests(docs: DataFrame, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Token pieces of documents with a checksum in place of the ids."""
    return token_pieces(docs, tokenizer_file(), remembered=remembered).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the trained filter."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; three tenths are enough to keep one."""
    measured = saved(document_statistics(_table(spark, folder, "documents")), "document-statistics")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality(measured, train_scorer(measured, labels)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
