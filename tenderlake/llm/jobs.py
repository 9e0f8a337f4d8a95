"""Jobs of (spark, tables_dir) that run the corpus operators over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import (
    decontaminate,
    fill_middle,
    language_id,
    line_dedup,
    minhash,
    packing,
    quality,
    ranked_search,
    recurrent_lm,
    sampling,
    simhash,
    suffix_index,
    url_filter,
)
from tenderlake.plans.context import read_table, stage

#: Labelled documents that the quality model is fitted on, at most about so many.
QUALITY_SAMPLE = 6_000

#: Batches in which documents enter the index of passages, so that it compares and merges its tables.
SUFFIX_BATCHES = 3

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked by the listed rules or else by the trained model."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and lost per document, and a digest of the text that is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items too, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents that training leaves out, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, as learnt from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = language_id.train(docs.filter("not held_out"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its group of near-copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood of good quality, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = labels.filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id"), 4, 2))
    chosen = stage(sampling.about(labels, QUALITY_SAMPLE, "doc_id"), "quality-labels")
    model = quality.train(docs.join(F.broadcast(chosen), "doc_id"), max_docs=QUALITY_SAMPLE)
    scored = quality.score(docs, model, name="score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model learnt from nine tenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = recurrent_lm.train(docs.filter(~held_out(F.col("doc_id"), 10, 0)))
    return recurrent_lm.score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 10, 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes lost per document to passages that earlier documents hold, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_index.drop_repeated_passages(docs, batches=SUFFIX_BATCHES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is laid out as a fill-in-the-middle example, and digests of the result
    and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts with mostly the same four-word sequences, and whether it is
    the one of its group to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = minhash.near_duplicates(docs, length=4)
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return ranked_search.rank_documents(docs, read_table(spark, tables_dir, "benchmark"), k=50)
