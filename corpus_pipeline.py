"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept. Its rows are written to
the cluster's shared folder and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcost.session import ensure_importable
from llm.near_duplicates import near_duplicate_groups
from llm.packing import pack_documents
from llm.personal_data import without_personal_data
from llm.quality import fit_quality, good_documents
from llm.repeated_passages import without_repeated_passages
from llm.storage import stored, table


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars, where there is one, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that fail the quality rules."""
    return good_documents(docs, fit_quality(docs, table(spark, folder, "labels")))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    dropped = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves passages that repeat across documents only where they come first."""
    return _with_length(without_repeated_passages(docs))


def personal_data_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_length(without_personal_data(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A place in a training sequence for every token of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("repeated passages", repeated_passage_removal),
    ("personal data", personal_data_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents table in the folder."""
    ensure_importable(spark)
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
