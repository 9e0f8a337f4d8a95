"""Gap-free row numbering without a global window over data rows.

Rows are cut into chunks of at most ``chunk_rows`` consecutive positions of the last
order column (a line number).  One small aggregate counts the rows of each chunk, a
window over that per-chunk table turns counts into offsets, and ``row_number`` runs
per chunk.  No task ever holds more than one chunk, however large one file or one
group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "id",
    start: Column | int = 0,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``name`` = start + 1, 2, ... within ``group_cols`` in ``order_cols`` order.

    The last order column must be an integer position (such as ``line_no``); the
    others are kept whole in the chunk key, so chunks follow the same order.
    """
    *outer, last = list(order_cols)
    chunk_key = [*group_cols, *outer, "_chunk"]
    keyed = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk_rows)))
    sizes = keyed.groupBy(*chunk_key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(*outer, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*chunk_key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*chunk_key).orderBy(*[F.col(c) for c in order_cols])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        keyed.join(offsets, on=chunk_key, how="inner")
        .withColumn(name, (start_col + F.col("_off") + F.row_number().over(within)).cast("bigint"))
        .drop("_chunk", "_off")
    )


def number_small(df: DataFrame, order_cols: Sequence[str | Column], name: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``row_number`` for tables of metadata (one row per file, field or chunk)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def first_n_per_group(
    df: DataFrame, group_col: str, position_col: str, n: int, name: str = "rank", chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """The ``n`` rows of each group with the smallest positions, ranked 1..n.

    Chunks of positions are counted first; chunks that start at or beyond rank ``n``
    are dropped before any row is sorted, so a very large group costs one scan, not a
    sort of the whole group in one task.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(position_col) / F.lit(chunk_rows)))
    sizes = keyed.groupBy(group_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group_col, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")).filter(
        F.col("_off") < n
    )
    within = Window.partitionBy(group_col, "_chunk").orderBy(position_col)
    ranked = keyed.join(offsets, [group_col, "_chunk"]).withColumn(
        name, (F.col("_off") + F.row_number().over(within)).cast("bigint")
    )
    return ranked.filter(F.col(name) <= n).drop("_chunk", "_off")


def end_of_first_n(df: DataFrame, group_col: str, position_col: str, n: int, block_rows: int = 1000) -> DataFrame:
    """Per group, as ``end``, the position of the last of its ``n`` rows with the smallest positions.

    Rows are counted per block of positions.  Only the block that a group's ``n``-th row lies in is
    sorted, so no task sorts more than some blocks however many rows there are.  Groups are such as files:
    a row for each is small."""
    placed = df.select(group_col, position_col, F.floor(F.col(position_col) / F.lit(block_rows)).alias("_block"))
    sizes = placed.groupBy(group_col, "_block").agg(F.count(F.lit(1)).alias("_n"), F.max(position_col).alias("end"))
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.withColumn("_left", F.lit(n) - F.coalesce(F.sum("_n").over(before), F.lit(0))).filter("_left > 0")
    ending = F.broadcast(blocks.filter("_n > _left").select(group_col, "_block", "_left"))  # at most one per group
    cut = placed.join(ending, [group_col, "_block"])
    within = Window.partitionBy(group_col, "_block").orderBy(position_col)
    cut = cut.withColumn("_rank", F.row_number().over(within)).filter("_rank = _left")
    ends = blocks.filter("_n <= _left").select(group_col, "end").unionByName(cut.select(group_col, F.col(position_col).alias("end")))
    return ends.groupBy(group_col).agg(F.max("end").alias("end"))
