"""From physical lines to records: strict parsing, quarantine, lineage, routing and keys.

Canonical order of records is ``(arrival_ts, file_path, line_no)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import jsonvalues as J
from tenderlake.functions.text import base_name, kind_of_file
from tenderlake.operators.numbering import number_small
from tenderlake.sources.feed import scanned

ORDER = ["arrival_ts", "file_path", "line_no"]

# Record kinds (file base name up to the first '_') that feed a child table.
CHILD_KINDS = ("bandi", "aggiudicazioni", "partecipanti", "varianti")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every physical line of scanned files with ``raw_json`` (the stripped text),
    ``status`` (blank, record, not_object, invalid_json) and the parsed value ``v``."""
    line = F.col("line")
    bare = line.startswith("{") & line.endswith("}")  # most lines; trimming would go through all their characters
    stripped = scanned(lines).select(
        "line_id", "file_path", "line_no", "arrival_ts", F.when(bare, line).otherwise(J.strip_ws(line)).alias("raw_json")
    )
    parsed = stripped.select("*", J.in_array(F.col("raw_json")).alias("_array"))
    judged = parsed.select("*", J.is_one_value(F.col("raw_json"), F.col("_array")).alias("_valid"))
    status, value = J.line_status(F.col("raw_json"), F.col("_array"), F.col("_valid"))
    return judged.select(*stripped.columns, status.alias("status"), value.alias("v"))


def not_blank(classified: DataFrame) -> DataFrame:
    """Lines of any other status than blank, told by their text, so that no line is parsed for it."""
    return classified.filter(F.col("raw_json") != "")


def records(classified: DataFrame) -> DataFrame:
    """Records only: lines that are exactly one strict JSON object."""
    return classified.filter(F.col("status") == "record").drop("status")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    return records(classify_lines(lines)).select("line_id", "file_path", "line_no", "raw_json")


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad lines with a reason and their first 200 characters."""
    return classified.filter(F.col("status").isin("not_object", "invalid_json")).select(
        "line_id",
        "file_path",
        "line_no",
        F.col("status").alias("reason"),
        F.substring("raw_json", 1, 200).alias("snippet"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    return quarantine(classify_lines(lines))


def route(recs: DataFrame, kinds: Sequence[str] = CHILD_KINDS, prefix_map: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``kind`` (base name up to the first '_') and ``target`` (the child table kind
    when the kind matches one exactly, else NULL).  ``prefix_map`` optionally maps
    further kinds onto targets."""
    kind = kind_of_file(F.col("file_path"))
    target = F.when(kind.isin(*kinds), kind)
    for k, t in (prefix_map or {}).items():
        target = F.when(kind == k, F.lit(t)).otherwise(target)
    return recs.withColumn("kind", kind).withColumn("target", target)


def route_by_prefix(lines: DataFrame) -> DataFrame:
    return route(records(classify_lines(lines))).select("line_id", "kind", "target")


def with_key(recs: DataFrame, key: str = "cig") -> DataFrame:
    """Add the usable tender key ``cig`` (NULL for keyless records)."""
    return recs.withColumn("cig", J.tender_key(J.field(F.col("v"), key), F.col("raw_json"), key))


def keyed(recs: DataFrame, key: str = "cig") -> DataFrame:
    return with_key(recs, key).filter(F.col("cig").isNotNull())


def filter_keyed(lines: DataFrame) -> DataFrame:
    return keyed(records(classify_lines(lines))).select("line_id", "cig")


def scan_files(lines: DataFrame) -> DataFrame:
    """Distinct scanned file paths."""
    return scanned(lines).select("file_path").distinct()


def file_order(classified_or_lines: DataFrame) -> DataFrame:
    """One row per scanned file: ``file_path``, first arrival and ``file_index`` 1.. in
    order of (earliest arrival_ts, file_path).  A table of file metadata only."""
    files = classified_or_lines.groupBy("file_path").agg(F.min("arrival_ts").alias("first_arrival"))
    return number_small(files, ["first_arrival", "file_path"], "file_index")


def tag_lineage(recs: DataFrame, files: DataFrame, run_epoch: int) -> DataFrame:
    """Attach source_file, source_path, file_index and batch_id = RUN_fileindex."""
    return recs.join(files.select("file_path", "file_index"), "file_path").select(
        "line_id",
        base_name(F.col("file_path")).alias("source_file"),
        F.col("file_path").alias("source_path"),
        "file_index",
        F.concat(F.lit(str(int(run_epoch))), F.lit("_"), F.col("file_index").cast("string")).alias("batch_id"),
    )


def quarantine_summary(bad: DataFrame) -> DataFrame:
    """Bad lines counted per file and reason, with the first such line, to spot broken
    publishers before a load (a partial aggregate over the quarantine)."""
    return bad.groupBy("file_path", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )
