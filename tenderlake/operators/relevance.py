"""Relevance search by words: rows of text ranked by how well they match a search's words."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenderlake.plans.context import stage

#: How soon repeated words stop adding to a score, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def fold_text(text: str | None) -> str:
    """Canonically decomposed, without accents and other nonspacing marks, in lower case."""
    text = text or ""
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return text.lower()


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text)


def words(text: Column) -> Column:
    """The runs of letters and numbers of a text, folded, repeats included; none for null."""
    return F.array_remove(F.split(_folded(text), r"[^\p{L}\p{N}]+"), "")


def rank_by_words(texts: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """(search_id, rank, key, score): the ``k`` best texts that hold every word of a search.

    ``texts``: key (unique), text; ``searches``: search_id (unique), text.  A word weighs more
    the fewer texts hold it, and its repeats count less and less, also in long texts (BM25).  Equal
    scores rank by key.  A search without words finds nothing.  Only words that are searched for
    leave the scan of the texts, one row per text and word, and each task passes on its best ``k``
    per search at most.
    """
    asked = searches.select("search_id", F.array_distinct(words(F.col("text"))).alias("words"))
    asked = asked.select("search_id", F.size("words").alias("needed"), F.explode("words").alias("word"))
    counted = texts.select("key", words(F.col("text")).alias("words")).select("key", "words", F.size("words").alias("length"))
    totals = counted.agg(F.count("*").alias("texts"), F.avg("length").alias("mean_length"))
    found = stage(
        counted.select("key", "length", F.explode("words").alias("word"))
        .join(asked.select("word").distinct(), "word")
        .groupBy("key", "length", "word").agg(F.count("*").alias("f")), "searched-words")
    held = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = asked.join(held, "word").join(F.broadcast(totals)).select(
        "search_id", "needed", "word", "mean_length", rarity.alias("rarity"))  # totals are one row
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    scored = (
        found.join(weights, "word").groupBy("search_id", "needed", "key")
        .agg(F.count("*").alias("matched"), F.round(F.sum(part), 6).alias("score"))
        .filter("matched = needed")
    )
    best = Window.partitionBy("search_id").orderBy(F.desc("score"), "key")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("search_id", "rank", "key", "score")
