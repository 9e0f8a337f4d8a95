"""Run-based stores: incremental runs equal one run, re-runs change nothing, a
stopped run is retried cleanly, and a file stream equals the batch load."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feed_rows import lines_frame
from tenderlake.sinks import republished
from tenderlake.sinks import warehouse as W

# A small feed made up for the test: repeats, a keyless record, a bad line, a late file.
FEED = {
    "2023/n/bandi_0000001.json": ['{"cig": "A", "oggetto": "one", "tipo_bando": "x"}', '{"cig": "B", "oggetto": "b"}', "{bad"],
    "2023/n/partecipanti_0000002.json": ['{"cig": "A", "codice_fiscale": "1"}', '{"cig": "A", "codice_fiscale": "1"}'],
    "2024/m/aggiudicazioni_0000003.json": ['{"oggetto": "keyless"}', '{"cig": "B", "importo_aggiudicazione": 5}'],
    "2019/o/varianti_0000004.json": ['{"cig": "A", "oggetto": "late", "importo_variante": 2}'],
}


def snapshot(store):
    t = W.read_star_tables(store)
    return {name: sorted(tuple(r) for r in df.drop("line_id").collect()) for name, df in t.items()}


def test_two_runs_equal_one_and_rerun_is_noop(spark):
    lines = lines_frame(spark, FEED)
    one = W.StarStore(spark, tempfile.mkdtemp(prefix="one-"))
    W.load_star_run(one, lines)
    two = W.StarStore(spark, tempfile.mkdtemp(prefix="two-"))
    first = lines.filter(F.col("file_path").startswith("2023"))
    W.load_star_run(two, lines, files=first.select("file_path").distinct())
    W.load_star_run(two, lines)
    assert snapshot(one) == snapshot(two)
    assert W.load_star_run(one, lines) is None
    assert snapshot(one) == snapshot(two)
    master = {r["cig"]: r["oggetto"] for r in W.read_star_tables(one)["master"].collect()}
    assert master == {"A": "late", "B": ""}


def test_stopped_run_is_retried_without_duplicates(spark):
    lines = lines_frame(spark, FEED)
    clean = W.StarStore(spark, tempfile.mkdtemp(prefix="clean-"))
    W.load_star_run(clean, lines)
    retried = W.StarStore(spark, tempfile.mkdtemp(prefix="retry-"))
    W.load_star_run(retried, lines, stop_before_ledger=True)
    assert retried.last_run() == 0
    W.load_star_run(retried, lines)
    assert snapshot(clean) == snapshot(retried)


def test_compacted_store_keeps_rows_and_loads_on(spark):
    lines = lines_frame(spark, FEED)
    store = W.StarStore(spark, tempfile.mkdtemp(prefix="compact-"))
    paths = list(FEED)
    for path in paths[:3]:
        W.load_star_run(store, lines, files=spark.createDataFrame([(path,)], "file_path string"))
    before, files = snapshot(store), store.data_files()
    store.compact()
    assert snapshot(store) == before
    after = store.data_files()
    assert all(after[name][0] <= files[name][0] for name in files) and after["archive"][0] < files["archive"][0]
    store.compact()
    assert store.data_files() == after
    W.load_star_run(store, lines)
    whole = W.StarStore(spark, tempfile.mkdtemp(prefix="whole-"))
    W.load_star_run(whole, lines)
    assert snapshot(store) == snapshot(whole)


def test_later_run_replaces_master_rows_of_earlier_files(spark):
    lines = lines_frame(spark, {"bandi_1.json": ['{"cig": "A", "stato": "old"}'], "bandi_2.json": ['{"cig": "A", "stato": "new"}']})
    store = W.StarStore(spark, tempfile.mkdtemp(prefix="late-"))
    W.load_star_run(store, lines.filter("file_path = 'bandi_2.json'"))
    W.load_star_run(store, lines)
    assert [r["stato"] for r in store.master().collect()] == ["old"]
    assert [r["stato"] for r in store.master(last=1).collect()] == ["new"]


def test_files_that_are_not_text_fail_alone(spark):
    lines = lines_frame(spark, {"bandi_1.json": ['{"cig": "A"}'], "bandi_2.json": ['{"cig": "B", "stato": "\ufffd"}']})
    # One more line, made up for the test, that holds a byte no UTF-8 text has.
    broken = lines.filter("file_path = 'bandi_1.json'").withColumns({"line_no": F.lit(2), "line": F.expr("cast(X'7BFF' as string)")})
    store = W.StarStore(spark, tempfile.mkdtemp(prefix="broken-"))
    W.load_star_run(store, lines.unionByName(broken))
    status = {r["file_path"]: (r["status"], r["record_count"], r["error_message"]) for r in store.ledger().collect()}
    assert status == {"bandi_1.json": ("failed", 0, "line 2 is not valid UTF-8"), "bandi_2.json": ("completed", 1, None)}
    assert [r["cig"] for r in store.master().collect()] == ["B"]
    W.load_star_run(store, lines)
    assert sorted(r["cig"] for r in store.master().collect()) == ["A", "B"]
    assert [r["file_path"] for r in store.ledger().filter("run_id = 2").collect()] == ["bandi_1.json"]


def test_files_published_again_are_skipped(spark):
    one, two = '{"cig": "A", "codice_fiscale": "1"}', '{"cig": "B"}'
    files = {
        "2024/b/partecipanti_5.json": [one, one, two],
        "2024/a/partecipanti_9.json": ["", one, "{bad", f"  {one}", two],  # the same records
        "2024/c/varianti_1.json": [one, one, two],  # another kind
        "2024/d/partecipanti_1.json": [one, two, one],  # another order
        "2024/e/partecipanti_2.json": [one, two],
        "2024/f/partecipanti_5.json": ["{bad"],
        "2024/g/partecipanti_6.json": [""],
    }
    lines = lines_frame(spark, files)
    store = W.StarStore(spark, tempfile.mkdtemp(prefix="copies-"))
    assert republished.load_without_copies(store, lines) == 1
    copy = "2024/a/partecipanti_9.json"
    expected = {p: (None, {1: 3, 2: 3, 3: 3, 4: 3, 5: 2, 6: 0, 7: 0}[i]) for i, p in enumerate(files, 1)}
    expected[copy] = ("2024/b/partecipanti_5.json", 0)
    read = lambda: {r["file_path"]: (r["copy_of"], r["records_loaded"]) for r in republished.loaded_files(store).collect()}
    assert read() == expected
    plain = W.StarStore(spark, tempfile.mkdtemp(prefix="plain-"))
    W.load_star_run(plain, lines.filter(F.col("file_path") != copy))
    assert snapshot(store) == snapshot(plain)
    assert republished.load_without_copies(store, lines) is None and W.load_star_run(store, lines) is None
    # a later run knows what earlier ones loaded, and records a copy though nothing is left to load
    later = lines_frame(spark, {"2020/partecipanti_7.json": [one, two]})
    assert republished.load_without_copies(store, later) == 2
    assert read() == expected | {"2020/partecipanti_7.json": ("2024/e/partecipanti_2.json", 0)}
    assert snapshot(store) == snapshot(plain)
    assert republished.load_without_copies(store, later) is None


def test_last_run_tells_where_ids_go_on(spark, monkeypatch):
    """A load doesn't read the marks of all runs before it, unless the last one only recorded a ledger."""
    lines = lines_frame(spark, FEED)
    store = W.StarStore(spark, tempfile.mkdtemp(prefix="marks-"))
    paths = list(FEED)
    for path in paths[:2]:
        W.load_star_run(store, lines, files=spark.createDataFrame([(path,)], "file_path string"))
    tables = W.read_star_tables(store)
    largest = {name: tables[name].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for name in W.NUMBERED_TABLES}
    read, written = [], W.StarStore.written
    monkeypatch.setattr(W.StarStore, "written", lambda self, table, folder="", run_id=None: read.append((table, run_id)) or written(self, table, folder, run_id))
    assert store.max_ids(2) == largest and read == [("id_marks", 2)]
    W.seed_ledger(store, spark.createDataFrame([], W.LEDGER_SCHEMA), 3)
    assert store.max_ids(3) == largest
