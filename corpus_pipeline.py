"""From raw documents to packed training sequences, stage by stage.

Each stage is ``f(spark, docs, folder)``: it takes what the stage before kept and
returns a DataFrame, which is stored before the next stage reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.boilerplate import drop_boilerplate_lines
from basketlens.llm.near_duplicates import keep_one_of_each_group
from basketlens.llm.packing import pack_documents
from basketlens.llm.quality_rules import keep_good_documents
from basketlens.llm.runtime import shared_folder
from basketlens.llm.source_mix import mixed_documents


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base rules or the rules learned from ``labels`` reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the lines that are boilerplate in their source."""
    return drop_boilerplate_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    return keep_one_of_each_group(docs, shingle_words=5, similarity=80)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or cuts each source to its share of all words."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens with their places in sequences of 2048."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet``; results of the stages stay in the shared checkpoint folder."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), shared_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
