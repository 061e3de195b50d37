"""From raw documents to packed training sequences, in four stages.

Every stage reads all that the one before it kept and writes its result as Parquet
below the checkpoint folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import near_dedup, packing, quality_classifier, quality_rules
from tablescope.llm.corpus_jobs import HELD_OUT, trusted_documents
from tablescope.llm.storage import saved, whole_row
from tablescope.plans.tables import load


def quality_rules_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read unlike trusted text."""
    return quality_rules.quality_rules(docs, trusted_documents(spark, folder), with_row=True).where("kept").select("row.*")


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for bad ones."""
    model = quality_classifier.fit(docs, load(spark, folder, "labels").where(f"not {HELD_OUT}"))
    return quality_classifier.score_quality(docs, model, with_row=True).where("predicted = 1").select("row.*")


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest doc_id, if any has one.

    Rows are numbered and written once, so that every reading gives the same numbers,
    also for rows with null or repeated ids.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), *whole_row(docs)), "numbered")
    groups = near_dedup.near_duplicates(rows.select("number", "row.text"), "number").select("number", "component_id")
    named = groups.join(rows.select("number", "row.doc_id"), "number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = named.groupBy("component_id").agg(F.min_by("number", order).alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_classifier_stage),
    ("near-duplicates", near_dedup_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
