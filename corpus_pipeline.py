"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.line_dedup import without_repeated_passages
from ledgerline.llm.quality_rules import good_documents
from ledgerline.llm.queries import mixture, packed
from ledgerline.llm.simhash import distinct_documents
from ledgerline.sources.tables import read_table
from ledgerline.workspace import drop_cut, write_cut


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return good_documents(docs)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no words left go."""
    return without_repeated_passages(docs).where(F.col("text").rlike("[^ \t-\r]"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs, shingle_words=3, max_bits=2)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture(docs).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *(F.col(f"doc.`{c}`").alias(c) for c in docs.columns)
    )


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", passages),
    ("near-duplicates", near_copies),
    ("source mixture", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each on the written result of the one before."""
    docs, written = read_table(spark, folder, "documents"), None
    for _, stage in STAGES[:-1]:
        read, (docs, path) = written, write_cut(stage(spark, docs, folder))
        if read:
            drop_cut(spark, read)
        written = path
    return STAGES[-1][1](spark, docs, folder)
