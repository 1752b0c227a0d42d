"""From raw documents to packed training sequences.

Each stage works on the documents that the one before it has kept, written as
Parquet to the shared folder in between, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.decontaminate import drop_leaks
from docfold.llm.jobs import tokenizer_path
from docfold.llm.line_dedup import drop_similar_lines
from docfold.llm.packing import pack_documents
from docfold.llm.quality_rules import fit_quality_rules, judge_quality
from docfold.llm.simhash import near_duplicates
from docfold.session import work_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judge = judge_quality(fit_quality_rules(docs, labels))
    return docs.where(judge(F.col("text"))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all lines that resemble each other."""
    return drop_similar_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and
    documents without an id."""
    copies = (near_duplicates(docs, shingle=3, distance=3)
              .where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal what is left out to training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the place of every kept piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
