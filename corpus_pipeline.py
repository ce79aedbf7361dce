"""Turn the raw corpus into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it left and the folder of corpus tables, and returns the
documents it leaves; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.credentials import redact_secrets
from cohortlab.llm.mixing import repeat_documents
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.quality import quality_rules
from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table


def document_key() -> Column:
    """What tells documents apart: their id or, for those without one, their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("without id"), "text"))


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ones that ``dropped`` (doc_id) names; rows of one document stay or go together."""
    return docs.join(dropped.select(F.col("doc_id").alias("_dropped")), document_key() == F.col("_dropped"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules do not reject."""
    judged = quality_rules(docs.select(document_key().alias("doc_id"), "text", "lang"), read_table(spark, sf_dir, "labels"))
    return drop_documents(docs, judged.where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_documents(docs, near_duplicates(docs.select(document_key().alias("doc_id"), "text")).where("NOT kept"))


def take_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with live credentials replaced by a mark."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as their source's weight asks, each at least once."""
    return repeat_documents(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", take_out_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one leaves is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
