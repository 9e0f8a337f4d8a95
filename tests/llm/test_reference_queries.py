"""Ranked search, near-duplicates and fill-in-the-middle against their reference SQL and odd rows."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import fill_middle, jobs, minhash, ranked_search


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    """The corpus with near-copies of one text that differ ever more, and search texts made up for the tests."""
    words = max((t for i, t, _ in corpus if t and i < 120), key=len).split()
    copies = [(300 + i, " ".join(w if j % 40 >= i else f"new{i}" for j, w in enumerate(words))) for i in range(12)]
    marked = [(400 + i, f"some text with a mark <{m}> in it") for i, m in enumerate("PSMX")]
    documents = [(i, t) for i, t, _ in corpus] + copies + marked
    benchmark = [(1, " ".join(words[:12])), (2, "BA, ko-lu ba; é É"), (3, "--"), (4, None), (5, "nowhere"), (6, " ".join(words))]
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(documents, "doc_id bigint, text string").write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def wanted(tables, sql, columns):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet/*.parquet'")
    return sorted(con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall(), key=repr)


@pytest.mark.parametrize("blocks", [512, 4])
def test_similar_documents(spark, tables, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", blocks)
    found = jobs.similar_documents(spark, tables)
    rows = rows_of(found)
    assert rows == wanted(tables, minhash.MINHASH_SQL, found.columns)
    assert sum(not r[3] for r in rows) == 5


@pytest.mark.parametrize("terms", [200_000, 20])
def test_documents_for_search_texts(spark, tables, monkeypatch, terms):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", terms)
    found = jobs.documents_for_benchmark(spark, tables)
    rows = rows_of(found)
    assert rows == wanted(tables, ranked_search.RANKED_SEARCH_SQL, found.columns)
    assert {r[0] for r in rows} == {1, 2, 6}


def test_fill_middle_examples(spark, tables):
    found = jobs.fill_middle_examples(spark, tables)
    rows = rows_of(found)
    assert rows == wanted(tables, fill_middle.FILL_MIDDLE_SQL, found.columns)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}


def test_every_form_is_restored(spark, docs, corpus):
    for percent in (0, 100):
        made = fill_middle.fill_in_middle(docs, percent=percent, spm_percent=50)
        back = made.select("doc_id", "form", fill_middle.restore(F.col("output"), F.col("form")).alias("text")).collect()
        assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t, _ in corpus}
        assert {r["form"] for r in back if r["text"]} == ({"psm", "spm"} if percent else {"plain"})


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "one two three four five six seven eight"
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text.upper()), (None, None), (1, "")], "doc_id bigint, text string")
    groups = minhash.near_duplicates(df)
    assert rows_of(groups) == sorted([(None, 4, 2), (3, 4, 2), (3, 4, 2), (2, 4, 2), (None, 0, None), (1, 0, 1)], key=repr)
    items = spark.createDataFrame([("a", "two TWO"), (None, "five"), ("a", "six")], "item_id string, text string")
    ranked = ranked_search.rank_documents(df, items, k=3)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked.orderBy("item_id", "rank").collect()] == [
        (i, n, d) for i in (None, "a") for n, d in ((1, 2), (2, 3), (3, 3))]
    assert fill_middle.fill_in_middle(df).count() == 6


def test_bounds_are_never_below_scores():
    texts = [b"a b c " * n + b"d e%d" % n for n in range(1, 40)]
    found = [ranked_search.count_terms(t) for t in texts]
    norms = [50 + n for n in range(len(texts))]
    signatures = ranked_search.Signatures(
        [ranked_search.hashes_of(c) for c in found], [pa.array(list(c.values())).to_numpy() for c in found], norms)
    search = ranked_search.SearchText(0, {b"a": 7, b"d": 300, b"e5": 9000, b"none": 5})
    scores = [search.score(c, norm) for c, norm in zip(found, norms, strict=True)]
    bounds = signatures.bounds(search)
    assert all(b >= s > 0 for b, s in zip(bounds, scores, strict=True)) and max(scores) == scores[4]


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    assert minhash.near_duplicates(empty).count() == 0
    assert fill_middle.fill_in_middle(empty).count() == 0
    assert ranked_search.rank_documents(empty, items).count() == 0
    assert ranked_search.rank_documents(empty, items.limit(0)).count() == 0
