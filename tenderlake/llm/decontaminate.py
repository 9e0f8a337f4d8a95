"""Finds passages of benchmark items in documents by winnowed fingerprints.

A span of ``m`` words shared by a document and an item always holds a word ``k``-gram
that is the smallest by hash among ``m - k + 1`` neighbours, in both texts alike.  So
each side keeps only those smallest grams, the two sets are joined, and every hit is
extended to the ``m``-word windows around it, which are then compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.common import ascii_lower, let, same_id, text_key
from tenderlake.plans.context import stage

#: What separates words: ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of the longest passage that can be looked for: a gram's position is known among 64.
LONGEST = 127


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _positions(last: Column) -> Column:
    """0 .. last, or nothing when ``last`` is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def winnowed(hashes: Column, k: int, window: int) -> Column:
    """(gram, pos) of the smallest ``k``-gram in each run of ``window`` grams.

    The last six bits of a gram's hash hold its position modulo 64, which tells equal
    grams apart and gives the position back."""
    grams = lambda h: F.transform(
        _positions(F.size(h) - k),
        lambda i: F.xxhash64(*[h[i + j] for j in range(k)]).bitwiseAND(F.lit(-64)).bitwiseOR((i % 64).cast("bigint")),
    )
    smallest = lambda g: F.transform(
        _positions(F.size(g) - window), lambda i: F.least(*[g[i + j] for j in range(window)]) if window > 1 else g[i]
    )
    changes = lambda s: F.filter(_positions(F.size(s) - 1), lambda i: (i == 0) | (s[i] != F.get(s, i - 1)))
    found = lambda s: F.transform(
        changes(s),
        lambda i: F.struct(
            s[i].bitwiseAND(F.lit(-64)).alias("gram"),
            (i + F.pmod(s[i].bitwiseAND(F.lit(63)).cast("int") - i, F.lit(64))).alias("pos"),
        ),
    )
    return let(hashes, lambda h: let(grams(h), lambda g: let(smallest(g), found)))


def _window_key(h: Column, start: Column, length: int) -> Column:
    """128-bit hash of the ``length`` words from ``start``."""
    run = [h[start + j] for j in range(length)]
    return F.struct(F.xxhash64(*run).alias("w1"), F.xxhash64(F.lit(1), *run).alias("w2"))


def _occurrences(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, start, items) for each document window of ``length`` words that
    is a window of an item.  ``items``: item_id and its word hashes ``h``."""
    k = (length + 1) // 2
    window = length - k + 1
    hits = items.select(F.explode(winnowed(F.col("h"), k, window)["gram"]).alias("gram")).distinct()
    item_windows = stage(
        items.select("item_id", F.explode(let(F.col("h"), lambda h: F.transform(
            _positions(F.size(h) - length), lambda i: _window_key(h, i, length)))).alias("w"))
        .groupBy("w.w1", "w.w2").agg(F.collect_set("item_id").alias("items")),
        "item-windows",
    )
    hashes = _word_hashes(F.col("text"))
    near = (
        docs.select("doc_id", "text_key", F.inline(winnowed(hashes, k, window)))
        .join(stage(hits, "item-grams"), "gram")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("hits"))
    )
    near = stage(near, "document-hits")
    back = length - k
    hit_docs = docs.join(near, same_id(docs, near, "text_key")).select(
        docs["doc_id"], docs["text_key"], _word_hashes(F.col("text")).alias("h"), "hits"
    )
    starts = lambda h: F.array_distinct(F.flatten(F.transform(
        F.col("hits"), lambda p: F.sequence(F.greatest(p - back, F.lit(0)), F.least(p, F.size(h) - length)))))
    windows = hit_docs.select("doc_id", "text_key", F.inline(let(F.col("h"), lambda h: F.transform(
        starts(h), lambda i: F.struct(i.alias("start"), _window_key(h, i, length).alias("w"))))))
    return windows.select("doc_id", "text_key", "start", "w.w1", "w.w2").join(item_windows, ["w1", "w2"]).select(
        "doc_id", "text_key", "start", (F.col("start") + length).alias("end"), "items"
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", length: int = 10,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a passage of ``length`` words that
    an item holds too), ``items`` (sorted ids, as text) and ``spans`` (start, end) in words.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.  An item
    of fewer words counts as one whole window; an item without words matches nothing.  A
    null text has no words.  Rows with the same id and text give equal rows, and rows with
    the same id and different texts are judged each on its own text.  Items with a null id
    match, but are not listed in ``items``.  An empty benchmark hits nothing.  ``length`` is at
    most ``LONGEST``.
    """
    if not 1 <= length <= LONGEST:
        raise ValueError(f"length must be from 1 to {LONGEST}, not {length}")
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    items = stage(
        benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), _word_hashes(F.col(item_text_col)).alias("h"))
        .filter(F.size("h") > 0), "benchmark-words",
    )
    size = F.least(F.size("h"), F.lit(length))
    # at most `length` values, whatever the size of the benchmark
    lengths = [r[0] for r in items.select(size.alias("n")).distinct().collect()]
    totals = own.select("doc_id", "text_key", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    if not lengths:
        return totals.select(F.col("doc_id").alias(id_col), "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                             F.array().cast("array<string>").alias("items"), none.alias("spans"))
    found = reduce(DataFrame.unionByName, [_occurrences(own, items.filter(size == n), n) for n in lengths])
    per_doc = found.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    joined = totals.join(per_doc, same_id(totals, per_doc, "text_key"), "left")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], s["end"]).alias("reach")),
        lambda a: a["n"].cast("bigint"),
    )
    return joined.select(
        totals["doc_id"].alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("spans", none).alias("spans"),
    )
