"""Jobs over a folder of tables: each takes (spark, folder) and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import (decontaminate, language, line_dedup, main_text, packing, personal_data,
                         quality_model, quality_rules, simhash, toxicity)
from docfold.llm.texts import in_split

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the matching passages."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"),
                                    _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from all but a held-out fifth of them."""
    docs = _table(spark, folder, "documents")
    held = in_split("doc_id", 5, 0)
    identify = language.identify_language(language.sample_languages(docs.where(~held)))
    return (docs.select("doc_id", held.alias("held_out"), identify(F.col("text")).alias("r"))
            .select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.certain"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    docs = _table(spark, folder, "documents")
    judge = quality_rules.judge_quality(
        quality_rules.fit_quality_rules(docs, _table(spark, folder, "labels")))
    return docs.select("doc_id", judge(F.col("text")).alias("r")).select("doc_id", "r.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from all but a held-out fifth of the labels."""
    docs, held = _table(spark, folder, "documents"), in_split("doc_id", 5, 0)
    labels = _table(spark, folder, "labels").where(~held)
    score = quality_model.score_quality(quality_model.fit_quality_model(docs, labels))
    return (docs.select("doc_id", held.alias("held_out"), score(F.col("text"))["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from all but a held-out quarter of the labels."""
    held = in_split("doc_id", 4, 2)
    labels = _table(spark, folder, "labels").where(~held)
    return (toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
            .select("doc_id", held.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that resemble one in an earlier document."""
    return line_dedup.drop_similar_lines(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, and how much of each kind."""
    docs = _table(spark, folder, "documents")
    find = personal_data.find_personal_data(personal_data.fit_field(docs))
    return docs.select("doc_id", find(F.col("text")).alias("r")).select("doc_id", "r.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
