"""Removes lines that many documents repeat: menus, notices, licence texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.common import SPACES, ascii_lower, other_columns, same_id, text_key
from tenderlake.plans.context import stage


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_docs`` documents,
    except in the document with the largest id that holds it.

    Lines are split at ``\\n`` and compared without surrounding white space and without
    regard to the case of A-Z; only forms of at least ``min_chars`` characters count.
    Returns the columns of ``docs`` with the kept text in ``text_col``, and ``n_lines``
    (before) and ``n_dropped``, which replace input columns of those names.

    A null text is one empty line and becomes an empty text.  Rows with the same id are
    one document: they count once and keep or lose a line together.  A row with a null
    id keeps all its lines and is not counted.  An empty table gives an empty table.

    Lines travel as 128-bit hashes; the distinct count per hash is combined before each
    shuffle, and a line found everywhere is split by adaptive execution when hashes meet
    their lines again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    lines = own.filter("doc_id is not null").select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    keys = (
        lines.withColumn("line", F.btrim("line", F.lit(SPACES)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select("doc_id", "text_key", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    repeated = stage(
        keys.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper"),
        "repeated-lines",
    )
    dropped = (
        keys.join(repeated, ["h1", "h2"])
        .filter("doc_id <> keeper")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    parts = docs.select(
        F.col(id_col).alias("doc_id"),
        text_key(F.col(text_col)).alias("text_key"),
        F.split(text, "\n").alias("lines"),
        other_columns(docs, id_col, text_col, "n_lines", "n_dropped").alias("rest"),
    )
    both = parts.join(dropped, same_id(parts, dropped, "text_key"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    new_text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    )
    out = {
        id_col: parts["doc_id"],
        text_col: new_text,
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint"),
    }
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return both.select(*[out.get(c, F.col("rest")[c]).alias(c) for c in names])
