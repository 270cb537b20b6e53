"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept. Documents that are
toxic or fail the quality rules go, one document of each group of near copies
stays, secrets are masked, and what is left is tokenized and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import host_rules, jaccard_join, queries, secrets, toxicity
from paysift.llm.set_links import Likeness
from paysift.llm.tables import read
from paysift.session import new_work_dir

#: Near copies share at least four fifths of their five-word shingles.
NEAR_COPIES = Likeness(width=5, numerator=4, denominator=5)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~queries.held_out()))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that mostly does."""
    return host_rules.judge(docs, "source").where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.without_near_duplicates(docs, NEAR_COPIES)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with their secrets masked, and their length as it is then."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in the training sequences."""
    return queries.pack_texts(docs.select("doc_id", "text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
