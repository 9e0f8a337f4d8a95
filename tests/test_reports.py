"""Reports over time, between sources and after a run, on records made up for the tests."""

from feed_rows import lines_frame

from tenderlake.operators import profile, records

FEED = {
    "a/bandi_1.json": [{"cig": "A", "stato": "x"}, {"cig": "B", "importo": 1}, {"cig": "C"}, {"cig": "A", "stato": "y"}],
    "b/varianti_2.json": [{"cig": "A", "stato": None}, {"cig": "B", "importo": "1.0"}, {"cig": "D"}],
}


def test_more_than_ten_thousand_fields_are_profiled(spark):
    lines = ["{" + ", ".join(f'"f{i}_{j}": {j}' for j in range(20)) + "}" for i in range(501)]
    recs = records.records(records.classify_lines(lines_frame(spark, {"bandi_1.json": lines})))
    found = profile.profile(spark, profile.normalized_entries(recs)).agg({"position": "max", "*": "count"}).first()
    assert sorted(found) == [10020, 10020]
