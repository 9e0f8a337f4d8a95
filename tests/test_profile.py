"""Field statistics and records with normalised names: their values, and that entries aren't sorted."""

from feed_rows import lines_frame
from pyspark.sql import functions as F

from tenderlake.operators import profile as PR
from tenderlake.operators import records as R
from tenderlake.plans.context import stage


def test_entries_are_counted_without_being_sorted(spark):
    recs = R.records(R.classify_lines(lines_frame(spark, {"b_1.json": ['{"a": "xyz", "b": 1}', '{"b": 2.5, "a": null}'], "b_2.json": ['{"B": 3, "a": "w"}']})))
    stats = PR.field_type_stats(PR.normalized_entries(recs))
    found = {(r["field"], r["type"]): (r["n"], r["_first"]["line_id"], r["_len"]) for r in stats.collect()}
    assert found == {("a", "VARCHAR"): (2, 1001, 3), ("b", "INT"): (2, 1001, None), ("b", "DOUBLE"): (1, 1002, None)}
    plan = stats._jdf.queryExecution().executedPlan().toString()
    aggregates = [x for x in plan.splitlines() if "Aggregate(" in x or "HashAggregate" in x]
    assert "HashAggregate" in aggregates[-1]


def test_a_sample_is_each_files_first_records_and_moves_none(spark):
    lines = {"b_1.json": ['{"a": 1}', "no record", '{"a": 2}', '{"a": 3}'], "b_2.json": ['{"a": 4}']}
    recs = stage(R.records(R.classify_lines(lines_frame(spark, lines))), "sampled-records")
    for n in (1, 2, 9):
        ranked = {r["line_id"] for r in PR.sample_per_file(recs, n).collect()}
        assert {r["line_id"] for r in PR.sampled(recs, n).collect()} == ranked
    plan = PR.sampled(recs, 2)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_full_profile_reads_the_records_once(spark):
    recs = R.records(R.classify_lines(lines_frame(spark, {"b_1.json": ['{"a": "xyz"}', '{"a": 1}', '{"a": "w"}']})))
    found = PR.full_data_profile(PR.normalized_entries(recs))
    assert [tuple(r) for r in found.collect()] == [("a", "VARCHAR", 2, 3, 3, "VARCHAR(6)")]
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_text_after_an_object_makes_a_line_invalid(spark):
    bad = ['{"a": 1}] {"b": 2}', '{"a": 1} ]', '{"a": 1}, null', '{"a": 1}, {"b": 2}', '{"a": 1} x', '{"a": 1}}', '{"a": 1},']
    good = ['{"a": [{"b": 1}]}', '{"a": "}]"}', "{}", '{"a": [{}], "b": [1, 2]}']
    found = R.classify_lines(lines_frame(spark, {"b_1.json": bad + good})).orderBy("line_no").collect()
    assert [r["status"] for r in found] == ["invalid_json"] * len(bad) + ["record"] * len(good)


def test_any_files_are_profiled_from_statistics_of_all(spark):
    recs = R.records(R.classify_lines(lines_frame(spark, {"b_1.json": ['{"a": 1, "b": 2}'], "c_1.json": ['{"b": "text", "a": 1}', '{"b": "t"}']})))
    one = F.col("file_path").endswith("b_1.json")
    of_all = PR.file_statistics(PR.normalized_entries(recs))
    assert sorted(PR.profile_of(spark, of_all.filter(one)).collect()) == sorted(PR.profile(spark, PR.normalized_entries(recs.filter(one))).collect())
