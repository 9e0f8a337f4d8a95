"""Feed sources: the raw JSON Lines feed as a table of physical lines.

Every ingest job works on a *lines* frame with the columns
``line_id, file_path, line_no, line, arrival_ts`` (one row per physical line, the
path relative to the feed base).  Such a frame comes either from a table that already
holds the lines, or from a directory tree of files read with Spark's text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.text import base_name

LINE_COLUMNS = ["line_id", "file_path", "line_no", "line", "arrival_ts"]


def lines_from_table(df: DataFrame) -> DataFrame:
    """Use a table of feed lines as it is, keeping only the columns the jobs read.

    Parsing is CPU-bound, so a table that scans as fewer splits than the cluster has
    cores (a small table stored as one file) is spread round-robin first; a large
    table already scans as many splits and is left alone.
    """
    out = df.select(*LINE_COLUMNS)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if out.rdd.getNumPartitions() < cores:
        out = out.repartition(cores)
    return out


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    return lines_from_table(spark.read.parquet(path))


def read_feed_tree(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Read every file under ``root`` whose base name matches ``glob`` into a lines frame.

    The text source has no line index, so lines are numbered from each split's start
    offset and the scan order inside the split: one small aggregate per split gives
    the offsets.  ``arrival_ts`` is the file's modification time.  ``line_id`` packs a
    per-file ordinal (files in arrival order) and the line number.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_abs"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("arrival_ts"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    return number_scanned_lines(raw, root)


def number_scanned_lines(raw: DataFrame, root: str) -> DataFrame:
    """Turn text-source rows (``line, _abs, _block, arrival_ts, _pos``) into a lines frame."""
    splits = raw.groupBy("_abs", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_abs").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_abs", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    files = raw.groupBy("_abs").agg(F.min("arrival_ts").alias("_ts"))
    files = files.withColumn("_ord", F.row_number().over(Window.orderBy("_ts", "_abs")))
    root_part = _path_part(root).rstrip("/") + "/"
    decoded = F.try_url_decode(F.replace(F.col("_abs"), F.lit("+"), F.lit("%2B")))
    rel = F.expr(f"substr(url_decode_rel, instr(url_decode_rel, '{_sql_quote(root_part)}') + {len(root_part)})")
    line_no = F.col("_off") + F.col("_pos") - F.col("_first") + 1
    return (
        raw.join(splits, ["_abs", "_block"])
        .join(files.select("_abs", "_ord"), "_abs")
        .withColumn("url_decode_rel", decoded)
        .select(
            (F.col("_ord").cast("bigint") * F.lit(1 << 32) + line_no).alias("line_id"),
            rel.alias("file_path"),
            line_no.cast("int").alias("line_no"),
            "line",
            "arrival_ts",
        )
    )


def _path_part(root: str) -> str:
    """The path component of a root given as a plain path or a URI."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if root.startswith("file:"):
        return root[len("file:"):]
    import os

    return os.path.abspath(root)


def _sql_quote(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def scanned(lines: DataFrame) -> DataFrame:
    """Lines of files a recursive ``*.json`` scan reads: base name ends in '.json'
    (case-sensitive).  The suffix test on the whole path is pushed into the scan."""
    return lines.filter(F.col("file_path").endswith(".json"))


def scan_json_tree(lines: DataFrame) -> DataFrame:
    """One row per scanned file with its base name and physical line count."""
    return (
        scanned(lines)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("file_path", base_name(F.col("file_path")).alias("file_name"), "lines")
    )
