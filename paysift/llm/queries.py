"""The corpus operators applied to the tables of a data folder.

Every function takes the session and a folder, reads whole tables and returns
one row for each document, piece, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import byte_bpe, hard_negatives, host_rules, jaccard_join, licenses, minhash, packing, secrets, shards, toxicity, url_filter, vector_topk, whitening
from paysift.llm.numbering import number_within
from paysift.llm.set_links import Likeness
from paysift.llm.tables import read
from paysift.session import checkpoint_root

#: Tokens in a packed sequence.
SEQUENCE_TOKENS = 2048
#: Rules for the hosts and paths of pages.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those found by form alone."""
    found = read(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_form = F.filter("spans", lambda s: s["kind"].isin(*secrets.FORM_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.FORM_KINDS),
        F.sha2(written(by_form), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents on eight shards by a weighted hash tree, and where they would be with one shard more."""
    tree = shards.even_tree(8)
    text = F.coalesce("text", F.lit(""))
    checkpoint_root(spark)
    placed = (
        read(spark, data_dir, "documents")
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .select("*", F.lit("key").alias("law"), shards.place(F.col("doc_id"), tree).alias("shard"), shards.place(F.col("doc_id"), shards.with_new_region(tree, 8)).alias("grown_shard"))
        .checkpoint()
    )
    numbered = number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return read(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = read(spark, data_dir, "documents").select("doc_id", licenses.license_scan(F.col("text")).alias("r"))
    return found.select("doc_id", "r.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of every document; its source takes the place of a host."""
    judged = host_rules.judge(read(spark, data_dir, "documents"), "source", carried=["doc_id"])
    return judged.select("row.doc_id", *host_rules.COUNTS, "base_failed", "kept")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out ones."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector by inner product of whole numbers."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector_topk.whole_numbers(F.col("embedding"), 256).alias("codes"))
    return vector_topk.top_products(vectors, F.col("vec_id") % 50 == 0, 5)


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for the positives of every hundredth vector; every seventh vector has its label moved on by one, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), vector_topk.whole_numbers(F.col("embedding"), 256).alias("codes"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors on their eight leading components, scaled to unit variance."""
    steps = vector_topk.whole_numbers(F.col("embedding"), 1024)
    found = whitening.whiten(read(spark, data_dir, "embeddings").select("vec_id", steps.alias("steps")), F.transform("steps", lambda x: x + 100_000), 8)
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048 tokens."""
    return pack_texts(read(spark, data_dir, "documents").select("doc_id", "text"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pieces of ``doc_id`` and ``text``, packed best-fit."""
    words = tokenizer_file("word_bpe_49k.json")
    checkpoint_root(docs.sparkSession)
    pieces = docs.select("doc_id", F.explode(packing.token_pieces(F.col("text"), words, SEQUENCE_TOKENS)).alias("p")).select("doc_id", "p.*").checkpoint()
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", PAGE_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of 90 % equal three-word shingles connect."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = jaccard_join.similar_groups(docs, Likeness(3, 9, 10))
    return found.select("row.doc_id", "n_shingles", F.col("component").alias("component_id"))


def near_duplicates_by_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by links of 85 % equal three-word shingles; the document with the least id of each group stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = minhash.near_duplicates(docs, Likeness(3, 17, 20)).select("row.doc_id", "n_shingles", F.col("component").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
