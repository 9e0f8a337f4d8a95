"""Inferred-schema jobs: field profiling, value cleaning and the first-wins wide load.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
profile used for typing is the majority vote over the first rows of every scanned
file (:func:`tenderlake.operators.profile.sample_per_file`).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators import ledger as L
from tenderlake.operators import profile as PR
from tenderlake.operators import records as R
from tenderlake.operators import wide as WD
from tenderlake.plans.context import input_state, new_folder
from tenderlake.plans.star import HISTORY_RUN, _staged, classified, feed, load_ledger, parsed_records
from tenderlake.sinks import widestore as WS


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_records(spark, tables_dir)


def _sample_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.normalized_entries(PR.sampled(_records(spark, tables_dir)))


def _file_statistics(spark: SparkSession, tables_dir: str, entries=_sample_entries) -> DataFrame:
    """What the samples of all files hold, file by file, so that any set of files can be profiled."""
    return _staged(spark, tables_dir, "file-statistics", lambda: PR.file_statistics(entries(spark, tables_dir)))


def _profile(spark: SparkSession, tables_dir: str, entries=_sample_entries) -> DataFrame:
    """The per-file-sample profile, computed once per session and input folder."""
    return _staged(spark, tables_dir, "sample-profile", lambda: PR.profile_of(spark, _file_statistics(spark, tables_dir, entries)))


def normalize_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.normalize_field_names(_records(spark, tables_dir))


def sample_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.sample_per_file(_records(spark, tables_dir)).select("line_id", "file_path", "rank")


def field_type_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.field_type_histogram(_sample_entries(spark, tables_dir)).drop("_first")


def field_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir).select("field", "max_len")


def majority_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir).select("field", "type", "position")


def size_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir).select("field", "column_type")


def sanitize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir).select("field", "column_name")


def full_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.full_data_profile(PR.normalized_entries(_records(spark, tables_dir)))


def _two_profiles(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run 1 profiles files the ledger records as completed; run 2 every scanned file."""
    done = L.completed_paths(load_ledger(spark, tables_dir))
    loaded = _file_statistics(spark, tables_dir).join(done, "file_path", "left_semi")
    return PR.profile_of(spark, loaded), _profile(spark, tables_dir)


def field_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    first, latest = _two_profiles(spark, tables_dir)
    return PR.merge_mappings(first, latest)


def schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    first, latest = _two_profiles(spark, tables_dir)
    return PR.schema_changes(first, latest)


# -- cleaning over keyed records ---------------------------------------------------


def _wide_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with their normalised field map, staged once per session."""
    return _staged(spark, tables_dir, "wide-records", lambda: WD.wide_records(_records(spark, tables_dir)))


def keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WD.with_key(_wide_records(spark, tables_dir))


def _stored_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample's entries for jobs that need the stored field maps anyway: no record is parsed again."""
    return WD.placed_entries(PR.sampled(_wide_records(spark, tables_dir)))


def _keyed_entries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prof = _profile(spark, tables_dir, _stored_entries)
    return WD.keyed_entries(keyed_records(spark, tables_dir)), prof


def clean_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.cleaned_strings(e, prof)


def coerce_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.per_field_values(e, prof, "DOUBLE")


def coerce_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.per_field_values(e, prof, "INT")


def coerce_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.per_field_values(e, prof, "VARCHAR")


def coerce_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.per_field_values(e, prof, "BOOLEAN")


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, prof = _keyed_entries(spark, tables_dir)
    return WD.rejected_values(e, prof)


def project_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned values of every keyed record, typed by the vote of all records."""
    entries = WD.placed_entries(_wide_records(spark, tables_dir))
    fields = PR.collect_fields(_staged(spark, tables_dir, "whole-profile", lambda: PR.profile(spark, entries)))
    return WD.project_wide(keyed_records(spark, tables_dir), fields)


def _side_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WD.side_rows(keyed_records(spark, tables_dir), _profile(spark, tables_dir, _stored_entries))


def split_side_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _side_rows(spark, tables_dir).select("line_id", "cig", "field", "value_json")


def upsert_side_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WD.upsert_side(_side_rows(spark, tables_dir)).select("field", "cig", "value_json", "source_file")


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WD.first_per_key(keyed_records(spark, tables_dir)).select("cig", "first_line_id", "records")


# -- loads -------------------------------------------------------------------------

_STORES: dict[tuple[str, str, str], str] = {}
_LOCK = threading.Lock()


def _memo(spark: SparkSession, tables_dir: str, label: str, build) -> WS.WideStore:
    key = (spark.sparkContext.applicationId, input_state(spark, tables_dir, "feed_lines", "load_ledger"), label)
    with _LOCK:
        root = _STORES.get(key)
        if root is None:
            root = new_folder(spark, label)
            build(WS.WideStore(spark, root))
            _STORES[key] = root
    return WS.WideStore(spark, root)


def wide_store(spark: SparkSession, tables_dir: str) -> WS.WideStore:
    return _memo(
        spark,
        tables_dir,
        "wide",
        lambda st: WS.load_wide_run(st, feed(spark, tables_dir), classified=classified(spark, tables_dir)),
    )


def wide_columns(store: WS.WideStore) -> list[str]:
    """Value columns of the stored wide table (not the key, lineage or JSON columns)."""
    layout = store.snapshot("layout")
    json_cols = {r[0] for r in layout.filter(F.col("type") == "JSON").select("column_name").collect()}
    skip = {"cig", "created_at", "source_file", "batch_id"} | json_cols
    return [c for c in store.wide().columns if c not in skip]


def wide_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = wide_store(spark, tables_dir)
    return WD.long_form(store.wide(), wide_columns(store))


def write_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table's column layout, read back from storage."""
    store = wide_store(spark, tables_dir)
    fields = store.wide().schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position bigint, column_name string, data_type string")


def wide_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that a second run over the pending files adds to the wide table."""

    def build(store: WS.WideStore) -> None:
        lines, ledger, parsed = feed(spark, tables_dir), load_ledger(spark, tables_dir), classified(spark, tables_dir)
        done = L.completed_paths(ledger).join(R.scan_files(lines), "file_path", "left_semi")
        if WS.load_wide_run(store, lines, files=done, ledger_rows=ledger, classified=parsed) is None:
            WS.seed_ledger(store, ledger, HISTORY_RUN)
        WS.load_wide_run(store, lines, classified=parsed)

    store = _memo(spark, tables_dir, "wide-incremental", build)
    added = store.rows("wide", first=HISTORY_RUN + 1)
    keyed = keyed_records(spark, tables_dir)
    if added is None:
        return keyed.select("cig", "file_path", "line_no").limit(0)
    loaded = store.ledger().filter(F.col("run_id") > HISTORY_RUN).select("file_path")
    new = keyed.join(added.select("cig"), "cig", "left_semi").join(loaded, "file_path", "left_semi")
    return WD.first_per_key(new).select("cig", "file_path", "line_no")
