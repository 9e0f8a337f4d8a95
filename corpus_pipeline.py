"""Cleans a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage
before it kept.  All but the last return the columns of ``documents``.  Rows that share
an id are one document to the stages that drop documents, and stay or go together; a row
without an id is judged by its language alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import decontaminate, language_id, line_dedup, packing, simhash
from tenderlake.plans.context import read_table, stage

#: A text whose most likely language is less likely than this could be in several of the learnt ones.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach, and names it in ``lang``."""
    found = stage(language_id.identify(docs, language_id.train(docs)), "languages")
    kept = language_id.explained(found).filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that many documents repeat out of their texts."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    copies = stage(groups.filter("doc_id > component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontaminate.benchmark_overlap(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = stage(found.filter("n_hit > 0").select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the texts and lays them out in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
