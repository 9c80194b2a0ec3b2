"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of the other tables.  All but the last return documents with the
same columns; the last returns the place of every token piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import near_duplicates, saved
from floorgraph.llm.paragraph_dedup import repeated_text, without_paragraphs
from floorgraph.llm.queries import MIX_SHARE, MIX_WEIGHTS, token_digests
from floorgraph.llm.sequence_packing import packed
from floorgraph.llm.source_mix import mix_sources, mixed_documents
from floorgraph.llm.toxic_spans import examples, toxicity, train_tagger


def _with_new_text(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is one, up to date with ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.select(*[F.coalesce(F.length("text").cast(kind), "n_chars").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a tagger trained on the labelled ones finds toxic."""
    tagger = train_tagger(*examples(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxicity(rows, tagger).where("toxicity < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words or without an id stay.
    """
    groups = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    gone = groups.where("id <> component").select(F.col("id").alias("_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take paragraphs out of documents if an earlier document has one like them, and long passages that it has too."""
    return _with_new_text(without_paragraphs(docs, repeated_text(docs)))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut or leave out documents so that the sources reach their weights."""
    return _with_new_text(mixed_documents(docs, mix_sources(docs, MIX_WEIGHTS, MIX_SHARE)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and give their pieces places in sequences of 4096 tokens."""
    # Workers still hold the words of earlier stages, so they remember fewer here.
    return packed(token_digests(docs, remembered=150_000))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
