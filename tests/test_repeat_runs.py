"""Loads with nothing pending, without keys or with changed input, and reports on values.

All records are made up for the tests."""

import datetime as dt
import json

import pytest
from feed_rows import lines_frame
from pyspark.sql import functions as F

from tenderlake.functions import cleaning
from tenderlake.plans import star, wide
from tenderlake.sinks import sqlscript, warehouse

LEDGER = "entry_id bigint, file_path string, file_name string, status string, processed_at timestamp_ntz, error_message string"


def write_tables(spark, root, files, completed=(), requests=()):
    lines = {path: [json.dumps(r) for r in rows] for path, rows in files.items()}
    lines_frame(spark, lines).write.mode("overwrite").parquet(f"{root}/feed_lines.parquet")
    at = dt.datetime(2024, 1, 2)
    ledger = [(i, p, p.rsplit("/", 1)[-1], "completed", at, None) for i, p in enumerate(completed)]
    spark.createDataFrame(ledger, LEDGER).write.mode("overwrite").parquet(f"{root}/load_ledger.parquet")
    rows = [(i, "key", text) for i, text in enumerate(requests)]
    spark.createDataFrame(rows, "request_id int, kind string, text string").write.mode("overwrite").parquet(f"{root}/search_requests.parquet")
    return str(root)


FEED = {
    "2024/a/bandi_1.json": [{"cig": "A", "importo": 5, "data_pubblicazione": "2024-01-02", "tipo_bando": " Open "}],
    "2024/a/partecipanti_1.json": [
        {"cig": "A", "codice_fiscale": " X ", "ragione_sociale": "old", "importo_offerto": 3},
        {"cig": "A", "codice_fiscale": "X", "ragione_sociale": "new"},
        {"cig": "B", "codice_fiscale": "X"},
        {"cig": "B", "codice_fiscale": "Y", "importo_offerto": 7},
        {"cig": "B", "codice_fiscale": " "},
    ],
    "2024/a/aggiudicazioni_1.json": [{"cig": "A", "importo_aggiudicazione": 4}, {"cig": "A", "importo_aggiudicazione": 4}],
}


def test_nothing_pending_adds_nothing(spark, tmp_path):
    tables = write_tables(spark, tmp_path, FEED, completed=FEED)
    assert star.star_incremental_run(spark, tables).count() == 0
    assert wide.wide_incremental_run(spark, tables).count() == 0
    assert {r["table_name"]: r["rows"] for r in star.resume_interrupted_run(spark, tables).collect()}["ledger_new"] == 0


def test_master_without_keys_is_empty(spark, tmp_path):
    tables = write_tables(spark, tmp_path, {"2024/a/bandi_1.json": [{"oggetto": "no key"}]})
    assert {r["table_name"]: r["rows"] for r in star.table_counts(spark, tables).collect()}["master"] == 0
    assert star.star_import(spark, tables).count() == 0


def test_rows_added_to_the_input_are_seen(spark, tmp_path):
    tables = write_tables(spark, tmp_path, FEED)
    assert star.distinct_keys(spark, tables).first()[0] == 2
    write_tables(spark, tmp_path, FEED | {"2024/b/bandi_2.json": [{"cig": "C"}]})
    assert star.distinct_keys(spark, tables).first()[0] == 3


def test_other_read_errors_are_not_taken_for_an_empty_store(spark, tmp_path):
    store = warehouse.StarStore(spark, str(tmp_path))
    assert store.last_run() == 0
    (tmp_path / "ledger").mkdir()
    (tmp_path / "ledger" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception):
        store.last_run()


def test_integers_beyond_64_bits_are_rejected(spark):
    df = spark.createDataFrame([("9223372036854775808",), ("-9223372036854775808",), ("12.9",)], "s string")
    v = F.try_parse_json("s")
    out = df.select(cleaning.to_int(v), cleaning.rejected(v, "INT")).collect()
    assert [tuple(r) for r in out] == [(None, True), (-(2**63), False), (12, False)]


def test_script_accepts_children_before_their_master(spark, tmp_path):
    statements = spark.createDataFrame([(1, 0, 1, "INSERT")], "file_index int, table_order int, statement_no int, text string")
    sqlscript.write_script(spark, statements, str(tmp_path), 1)
    text = [spark.read.text(str(tmp_path / d)).collect() for d in ("0_schema", "1_inserts", "2_end")]
    assert "SET FOREIGN_KEY_CHECKS = 0;" in [r[0] for r in text[0]] and text[2][0][0] == "SET FOREIGN_KEY_CHECKS = 1;"
    assert all("COLLATE utf8mb4_0900_bin" in r[0] for r in text[0] if "CREATE" in r[0])
