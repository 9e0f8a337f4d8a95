"""Strict line parsing, keys and fixed-schema field rules on hand-made lines."""

from pyspark.sql import functions as F

from feed_rows import lines_frame
from tenderlake.operators import records as R
from tenderlake.operators import star as S


def classify(spark, lines):
    return {r["line_no"]: r["status"] for r in R.classify_lines(lines_frame(spark, {"2024/a/bandi_0000001.json": lines})).collect()}


def test_line_status(spark):
    lines = [
        '{"cig": "A1"}',
        "   ",
        '{"cig": "A1"} trailing',
        '{"a": 1, "a": 2}',
        '{"a": NaN}',
        "{'a': 1}",
        "[1, 2]",
        '"text"',
        '{"cig": "A1"',
        "﻿{\"cig\": \"A1\"}",
        '\t {"cig": "B2"}  ',
    ]
    got = classify(spark, lines)
    assert got[1] == "record"
    assert got[2] == "blank"
    assert got[3] == "invalid_json"
    assert got[4] == "invalid_json"
    assert got[5] == "invalid_json"
    assert got[6] == "invalid_json"
    assert got[7] == "not_object"
    assert got[8] == "not_object"
    assert got[9] == "invalid_json"
    assert got[10] == "invalid_json"
    assert got[11] == "record"


def test_only_json_suffix_is_scanned(spark):
    lines = lines_frame(spark, {"a/bandi_1.json": ['{"cig":"X"}'], "a/bandi_2.JSON": ['{"cig":"Y"}'], "a/bandi_3.json.bak": ['{"cig":"Z"}']})
    assert [r[0] for r in R.scan_files(lines).collect()] == ["a/bandi_1.json"]


def test_tender_key_rules(spark):
    # Keys in every spelling the feed may carry; made up for the test.
    values = ['"A1"', '""', "null", "0", "false", "[]", "{}", '"0"', '" "', "12", "true", '" a1 "']
    lines = ['{"cig": %s, "oggetto": "x"}' % v for v in values] + ['{"oggetto": "no key"}']
    typed = S.typed_records(R.classify_lines(lines_frame(spark, {"f/bandi_1.json": lines})))
    got = {r["line_no"]: r["cig"] for r in typed.collect()}
    assert got == {1: "A1", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: "0", 9: " ", 10: "12", 11: "1", 12: " a1 ", 13: None}


def test_missing_versus_null_fields(spark):
    lines = [
        '{"cig": "K", "oggetto": null, "importo": null}',
        '{"cig": "K"}',
        '{"cig": "K", "oggetto": {"b": 1, "a": 2}, "importo": "1.5"}',
        '{"cig": "K", "importo": "1,5", "stato": 3}',
        '{"cig": "K", "importo": true, "stato": "  pad  "}',
        '{"cig": "K", "importo": "N/A"}',
        '{"cig": "K", "importo": 1e3}',
    ]
    typed = S.typed_records(R.classify_lines(lines_frame(spark, {"f/aggiudicazioni_1.json": lines})))
    rows = {r["line_no"]: r for r in typed.collect()}
    assert rows[1]["oggetto"] is None and rows[1]["importo"] is None
    assert rows[2]["oggetto"] == "" and rows[2]["importo"] == 0.0
    assert rows[3]["oggetto"] == '{"b":1,"a":2}' and rows[3]["importo"] == 1.5
    assert rows[4]["importo"] is None and rows[4]["stato"] == "3"
    assert rows[5]["importo"] == 1.0 and rows[5]["stato"] == "  pad  "
    assert rows[6]["importo"] is None
    assert rows[7]["importo"] == 1000.0


def test_last_record_replaces_whole_master_row(spark):
    lines = lines_frame(
        spark,
        {
            "2023/x/bandi_1.json": ['{"cig": "K", "oggetto": "first", "importo": 10}', '{"cig": "J", "oggetto": "j"}'],
            "2021/y/partecipanti_1.json": ['{"cig": "K", "codice_fiscale": "01"}'],
        },
    )
    typed = S.typed_records(R.classify_lines(lines))
    master = {r["cig"]: r for r in S.upsert_last_wins(None, typed).collect()}
    # The bidder file arrived later, so its sparse record blanks subject and amount.
    assert master["K"]["oggetto"] == "" and master["K"]["importo"] == 0.0
    merged = {r["cig"]: r for r in S.upsert_merge_mode(typed).collect()}
    assert merged["K"]["oggetto"] == "first" and merged["K"]["importo"] == 10.0


def test_child_ids_follow_arrival_order(spark):
    lines = lines_frame(
        spark,
        {
            "2024/b/partecipanti_2.json": ['{"cig": "A", "codice_fiscale": "1"}', '{"cig": "A", "codice_fiscale": "1"}'],
            "2020/a/partecipanti_1.json": ['{"cig": "B", "codice_fiscale": "2"}', "broken", '{"cig": "C"}'],
        },
    )
    typed = S.typed_records(R.classify_lines(lines))
    rows = S.child_rows(typed, S.BIDDERS, start=F.lit(7)).orderBy("id").collect()
    assert [(r["id"], r["cig"]) for r in rows] == [(8, "A"), (9, "A"), (10, "B"), (11, "C")]


def test_quarantine_summary_counts_per_file_and_reason(spark):
    lines = lines_frame(spark, {"a/bandi_1.json": ['{"cig": "A"}', "[1]", "{x", "", '"s"', "{y"], "b/bandi_2.json": ['{"cig": "B"}']})
    got = {(r["file_path"], r["reason"]): (r["lines"], r["first_line_no"]) for r in R.quarantine_summary(R.quarantine_lines(lines)).collect()}
    assert got == {("a/bandi_1.json", "not_object"): (2, 2), ("a/bandi_1.json", "invalid_json"): (2, 3)}


def test_blank_lines_are_left_out_without_parsing(spark):
    kept = R.not_blank(R.classify_lines(lines_frame(spark, {"bandi_1.json": ["{}", "   ", "x"]})))
    assert sorted(r["status"] for r in kept.collect()) == ["invalid_json", "record"]
    filters = [x for x in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("parse_json" in x.lower() or "parsejson" in x.lower() for x in filters)
