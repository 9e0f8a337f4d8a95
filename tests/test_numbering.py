"""Chunked numbering equals a plain window numbering, for any chunk size."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlake.operators.numbering import end_of_first_n, first_n_per_group, number_rows


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 40)), min_size=1, max_size=60, unique=True),
    chunk=st.integers(1, 7),
    start=st.integers(0, 5),
)
def test_number_rows_matches_window(spark, rows, chunk, start):
    df = spark.createDataFrame(rows, "f string, line_no int")
    got = {(r["f"], r["line_no"]): r["id"] for r in number_rows(df, ["f", "line_no"], chunk_rows=chunk, start=start).collect()}
    w = Window.orderBy("f", "line_no")
    want = {(r["f"], r["line_no"]): r["id"] for r in df.withColumn("id", F.row_number().over(w) + start).collect()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 50)), min_size=1, max_size=60, unique=True),
    n=st.integers(1, 10),
    chunk=st.integers(1, 6),
)
def test_first_n_per_group(spark, rows, n, chunk):
    df = spark.createDataFrame(rows, "f string, line_no int")
    got = {(r["f"], r["line_no"], r["rank"]) for r in first_n_per_group(df, "f", "line_no", n, chunk_rows=chunk).collect()}
    want = set()
    for f in {f for f, _ in rows}:
        for rank, ln in enumerate(sorted(ln for g, ln in rows if g == f)[:n], start=1):
            want.add((f, ln, rank))
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 50)), min_size=1, max_size=60),
    n=st.integers(1, 10),
    block=st.integers(1, 6),
)
def test_end_of_first_n(spark, rows, n, block):
    df = spark.createDataFrame(rows, "f string, line_no int")
    got = dict(end_of_first_n(df, "f", "line_no", n, block_rows=block).collect())
    assert got == {f: sorted(ln for g, ln in rows if g == f)[:n][-1] for f in {f for f, _ in rows}}
