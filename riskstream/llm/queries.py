"""Runs of the text operators over the stored tables.

Each function takes a session and the folder that holds the tables, covers
the whole table, and returns one row per document, vector, page or pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontaminate import find_contamination, is_contaminated
from .embeddings import link_vectors
from .jaccard import similar_documents
from .pieces import encode_texts
from .quality import labelled_sample, score_quality, train
from .repeats import remove_repeats
from .secrets import KINDS, find_secrets, labelled_credentials, span_list
from .shards import shuffle_into_shards
from .token_counts import count_tokens

QUALITY_SAMPLE = 4000
SHARDS = 24


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, a quarter of all by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    The network learns from at most ``QUALITY_SAMPLE`` labelled documents,
    none of them held out.
    """
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    net = train(*labelled_sample(documents, labels, "quality", QUALITY_SAMPLE))
    return score_quality(documents, net).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label: ``vec_id, n_links, component_id, kept``."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the pattern matches, and all spans.

    Formats are learned from the credentials that the patterns find.
    """
    documents = read_table(spark, base_dir, "documents")
    found = find_secrets(documents, labelled_credentials(documents))
    base = F.filter("spans", lambda s: s.kind != "format")
    return found.select(
        "doc_id", *[_count_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_tokens(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of 13 words of an earlier document, and the rest's digest."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items found in every document, and whether they make up a twentieth of its words."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def piece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, checked by decoding them."""
    return encode_texts(read_table(spark, base_dir, "documents"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles: ``doc_id, n_shingles, component_id``."""
    return similar_documents(read_table(spark, base_dir, "documents"), width=3, percent=90)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place in it, beside its size in bytes with a length field of eight and its checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
