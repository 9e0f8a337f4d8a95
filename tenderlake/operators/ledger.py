"""File ledgers: which feed files are loaded, which to load next, and run reports.

A ledger has one row per load attempt: ``entry_id, file_path, file_name, status
('completed' or 'failed'), processed_at, error_message``.  Files are identified by
their exact relative path, never by base name, so two files that share a name in
different folders are tracked apart.  Everything here works on per-file tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators import records as R


def completed_paths(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == "completed").select("file_path").distinct()


def skip_imported_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files with no ledger row of any status for their exact path."""
    return files.select("file_path").join(ledger.select("file_path"), "file_path", "left_anti")


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files without a completed ledger row: failed ones are retried."""
    return files.select("file_path").join(completed_paths(ledger), "file_path", "left_anti")


def retry_failed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending files with ``retry`` true when the ledger holds a failed attempt."""
    failed = ledger.filter(F.col("status") == "failed").select("file_path").distinct().withColumn("retry", F.lit(True))
    return (
        pending_files(files, ledger)
        .join(failed, "file_path", "left")
        .select("file_path", F.coalesce("retry", F.lit(False)).alias("retry"))
    )


def latest_attempt(ledger: DataFrame) -> DataFrame:
    """Per file path: status and error of the latest attempt (processed_at, then entry_id)
    and the number of attempts."""
    latest = F.max_by(F.struct("status", "error_message"), F.struct("processed_at", "entry_id"))
    return ledger.groupBy("file_path").agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts")).select(
        "file_path", "_l.status", "attempts", "_l.error_message"
    )


def ledger_after_run(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """The ledger seen per file after a run that loaded ``loaded`` (file_path,
    record_count) successfully: loaded files are completed with their count, other
    paths keep their latest status with no count."""
    old = latest_attempt(ledger).select("file_path", "status", F.lit(None).cast("bigint").alias("record_count"))
    new = loaded.select("file_path", F.lit("completed").alias("status"), F.col("record_count").cast("bigint"))
    return old.join(new.select("file_path"), "file_path", "left_anti").unionByName(new)


def file_counts(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per scanned file: records, bad lines and first arrival (partial aggregates, so
    lines are combined per file before any shuffle).  ``classified`` may pass in an
    existing classification of ``lines`` that leaves out blank lines; files are then
    listed from ``lines`` itself, so a file of blank lines still gets its row."""
    if classified is None:
        classified = R.classify_lines(lines)
    counts = classified.groupBy("file_path").agg(
        F.count(F.when(F.col("status") == "record", 1)).alias("records"),
        F.count(F.when(F.col("status").isin("not_object", "invalid_json"), 1)).alias("bad_lines"),
    )
    files = R.scanned(lines).groupBy("file_path").agg(F.min("arrival_ts").alias("first_arrival"))
    return files.join(counts, "file_path", "left").select(
        "file_path",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        "first_arrival",
    )


def import_summary(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per file in load order: seq, records, bad lines, running total and percent done.

    The windows run over the per-file table (one row per file), not over data rows.
    """
    per_file = file_counts(lines, classified)
    order = Window.orderBy("first_arrival", "file_path")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    seq = F.row_number().over(order)
    return per_file.select(
        seq.cast("bigint").alias("seq"),
        "file_path",
        "records",
        "bad_lines",
        F.sum("records").over(running).cast("bigint").alias("running_records"),
        (F.lit(100.0) * seq / n).alias("pct_files"),
    )
