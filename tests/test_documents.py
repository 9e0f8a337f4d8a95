"""Nested tender documents, on rows made up for the test."""

from test_repeat_runs import write_tables

from tenderlake.plans import documents, star

CHILD_FIELDS = {"notices": "tipo_bando", "awards": "data_aggiudicazione", "bidders": "ragione_sociale", "amendments": "data_variante"}


def test_documents_hold_each_child_row_once(spark, tmp_path):
    odd = ['say "x"', "two\nlines", " padded ", "", None, " ü"]
    bids = [{"cig": "A", "ragione_sociale": odd[i % 6], "importo_offerto": 0.1 * i} for i in range(250)]
    feed = {
        "a/bandi_1.json": [{"cig": "A", "oggetto": odd[0], "importo": 1e-7, "tipo_bando": "t"}, {"cig": "B", "oggetto": ""}, {"cig": "a"}],
        "a/partecipanti_1.json": [*bids, {"cig": "B"}], "a/varianti_1.json": [{"cig": "A", "data_variante": odd[1]}] * 60,
        "a/cig_1.json": [{"cig": "C", "stato": None}],
    }
    tables = write_tables(spark, tmp_path, feed, completed=[])
    found = {(r["cig"], r["part"]): r for r in documents.export_tender_documents(spark, tables).collect()}
    assert sorted(found) == [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("B", 1), ("C", 1), ("a", 1)]
    assert [sum(len(found["A", p][t]) for t in CHILD_FIELDS) for p in (1, 2, 3, 4)] == [100, 100, 100, 11]
    stored = star.star_tables(spark, tables)
    for name, field in CHILD_FIELDS.items():
        rows = [(r["cig"], x["id"], x[field]) for _, r in sorted(found.items()) for x in r[name]]
        assert rows == sorted(map(tuple, stored[name].select("cig", "id", field).collect()), key=lambda r: r[:2])
    master = {r["cig"]: tuple(r) for r in stored["master"].collect()}
    for (cig, _), r in found.items():
        assert (cig, *tuple(r)[2:7]) == master[cig]
    assert found["C", 1]["bidders"] == [] and [b["importo_offerto"] for b in found["A", 1]["bidders"]] == [0.1 * i for i in range(99)]
