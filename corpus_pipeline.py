"""Prepare the documents table for language-model training, stage by stage.

Texts of poor quality go, one document of each near-duplicate group stays,
benchmark passages go, with the whole document where they make up much of it,
credentials are blanked out, and what is left is encoded as tokens. Every stage reads what the one before it wrote.
The first stage numbers its rows, and later ones remove rows by that number,
since document ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.decontaminate import remove_contamination
from riskstream.llm.jaccard import similar_documents
from riskstream.llm.pieces import encode_texts
from riskstream.llm.quality import labelled_sample, score_quality, train
from riskstream.llm.queries import QUALITY_SAMPLE, is_held_out
from riskstream.llm.secrets import find_secrets, labelled_credentials
from riskstream.session import new_job_dir
from riskstream.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts, with a ``row_id``; it learns from labelled ones that aren't held out."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    net = train(*labelled_sample(docs, labels, "quality", QUALITY_SAMPLE))
    return score_quality(docs, net, carry=COLUMNS).where("predicted = 1").select(
        F.monotonically_increasing_id().alias("row_id"), *COLUMNS)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts, with the row's number as their id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles."""
    groups = similar_documents(_by_row(docs), width=5, percent=80).withColumnRenamed("doc_id", "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).getField("row_id")
    kept = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(first.alias("row_id"))
    return docs.join(kept.select("row_id"), "row_id", "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words, without these passages."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"), "row_id")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    found = find_secrets(docs, labelled_credentials(docs), carry=COLUMNS)
    return found.select("doc_id", F.col("redacted").alias("text"), "lang", "source",
                        F.length("redacted").cast("long").alias("n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of all documents."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    folder, docs = new_job_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
