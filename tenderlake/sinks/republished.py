"""Loads that skip files published again with the same content.

Two files are copies when they have the same kind and the same record texts in the same
order; folders, blank and bad lines and the rest of the name don't matter.  A file's
fingerprint adds up one hash per record and position, so its records never have to meet in
one task.  Fingerprints are kept per run, so a copy that arrives later is recognised too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import base_name, kind_of_file
from tenderlake.operators import records as R
from tenderlake.operators.numbering import number_rows
from tenderlake.sinks import warehouse as W

PRINT = ["kind", "records", "print1", "print2"]


def file_fingerprints(classified: DataFrame) -> DataFrame:
    """``file_path, first_arrival, kind, records, print1, print2`` of each file with records."""
    readable = classified.groupBy("file_path").agg(
        F.min("arrival_ts").alias("first_arrival"), F.bool_and(F.is_valid_utf8("raw_json")).alias("readable")
    ).filter("readable").drop("readable")
    texts = R.records(classified).select("file_path", "line_no", F.xxhash64("raw_json").alias("a"), F.xxhash64(F.lit(1), "raw_json").alias("b"))
    placed = number_rows(texts, ["line_no"], ["file_path"], name="place")
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "place", "a", "b").cast("decimal(38,0)"))
    prints = placed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), total(1).alias("print1"), total(2).alias("print2"))
    return readable.join(prints, "file_path").select(
        "file_path", "first_arrival", kind_of_file(F.col("file_path")).alias("kind"), "records", "print1", "print2")


def find_copies(prints: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``file_path, copy_of`` for each file of ``prints`` whose content a ``known`` file has, or else
    one of ``prints`` that arrived before it (of files that arrived together, the first by path)."""
    files = prints.withColumn("_new", F.lit(1))
    if known is not None:
        files = files.unionByName(known.select(*prints.columns).withColumn("_new", F.lit(0)))
    first = files.groupBy(*PRINT).agg(F.min_by("file_path", F.struct("_new", "first_arrival", "file_path")).alias("copy_of"))
    return prints.join(first, PRINT).filter("file_path <> copy_of").select("file_path", "copy_of")


def load_without_copies(
    store: W.StarStore, lines: DataFrame, classified: DataFrame | None = None, run_ts: _dt.datetime | None = None
) -> int | None:
    """Load the pending files of ``lines`` but for copies, and record these as done in the ledger,
    with no records, so that no later run loads them.  Only files that were loaded through this
    function are recognised as originals in later runs.  See :func:`warehouse.load_star_run`."""
    if classified is None:
        classified = R.classify_lines(lines)
    done = store.ledger().filter(F.col("status") == "completed").select("file_path")
    last = store.last_run()
    run_id = last + 1
    store.write(file_fingerprints(classified.join(done, "file_path", "left_anti")), "file_prints", run_id)
    prints = store.spark.read.parquet(store.path("file_prints"))
    # an original is known once the run that loaded it is complete; a copy loaded no records
    originals = store.ledger().filter("status = 'completed' AND record_count > 0").select("file_path")
    known = prints.filter(F.col("run_id") <= last).join(originals, "file_path", "left_semi")
    store.write(find_copies(prints.filter(F.col("run_id") == run_id).drop("run_id"), known), "file_copies", run_id)
    copies = store.spark.read.parquet(store.path("file_copies", run_id))
    skipped = copies.select(
        F.lit(None).cast("bigint").alias("entry_id"), "file_path", base_name(F.col("file_path")).alias("file_name"),
        F.lit("completed").alias("status"), F.lit(run_ts or _dt.datetime.now()).cast("timestamp_ntz").alias("processed_at"),
        F.lit(None).cast("string").alias("error_message"), F.lit(0).cast("bigint").alias("record_count"), F.lit(0).cast("bigint").alias("bad_lines"))
    wanted = R.scan_files(lines).join(copies, "file_path", "left_anti")
    loaded = W.load_star_run(store, lines, files=wanted, run_ts=run_ts, classified=classified, skipped=skipped)
    if loaded is None and not copies.isEmpty():
        store.write_ledger(skipped, run_id)
        return run_id
    return loaded


def loaded_files(store: W.StarStore) -> DataFrame:
    """``file_path, copy_of, records_loaded`` for every file of the ledger."""
    ledger = store.ledger()
    copies = store.spark.read.parquet(store.path("file_copies"))
    return ledger.join(copies, ["run_id", "file_path"], "left").select("file_path", "copy_of", F.col("record_count").alias("records_loaded"))
