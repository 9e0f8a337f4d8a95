"""Line, near-copy, passage and benchmark operators against brute force over small texts."""

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tenderlake.llm import components, decontaminate, jobs, line_dedup, simhash, suffix_index


def ascii_lower(text):
    return text.encode().lower().decode()


def test_repeated_lines_stay_in_the_last_document_only(docs, corpus):
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text, _ in corpus:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(out) == len(corpus)
    for i, text, lang in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(holders.get(key(x), ())) >= 3 and max(holders[key(x)]) != i)]
        assert (out[i]["text"], out[i]["n_lines"], out[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (out[i]["lang"], out[i]["h1"]) == (lang, i)
    assert sum(r["n_dropped"] for r in out.values()) > 20


def test_lines_of_rows_with_equal_and_missing_ids(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (1, f"x\n{line}"), (2, line), (None, line), (None, line)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r["text"] for r in line_dedup.drop_repeated_lines(df).collect()].count(line) == 5  # two documents only
    df = df.union(spark.createDataFrame([(3, line)], df.schema))
    out = sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(df).collect())
    assert out == [(0, line), (0, line), (1, ""), (1, ""), (1, "x"), (2, ""), (3, line)]


def test_words_within_four_bits_share_a_key():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = reduce(lambda x, _: x ^ (np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)), range(4), a)
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(v)), strict=True)) for v in (a, b)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(len(a)))
    assert sorted(set((simhash.near_codewords() >= 0).sum(axis=1).tolist())) == [1, 6]


def test_near_duplicates_match_all_pairs(docs, corpus):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text, _ in corpus}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= low != group[i]
            group[i] = low
    out = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in out} == prints
    assert {r["doc_id"]: r["component_id"] for r in out} == group
    assert group[201] == 5 and group[205] == 203


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 62, 3)
    prints = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 60, (60, 2))})
    monkeypatch.setattr(simhash, "BLOCK", 8)
    runs = [np.zeros(len(prints), np.int64), np.array(prints)]
    import pyarrow as pa

    rows = [pa.RecordBatch.from_arrays([pa.array(x[i : i + 50]) for x in runs], ["key", "fp"]) for i in range(0, len(prints), 50)]
    out = [r for b in simhash._compare(iter(rows)) for r in b.to_pylist()]
    assert sorted(r["b"] for r in out if r["block"] is not None) == prints
    assert max(r["block"] for r in out) == (len(prints) - 1) // 8


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 160)] + [(7, 7), (200, None), (3, 2)]
    out = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in out} == {i: 0 for i in range(1, 41)} | {j: 100 for j in range(101, 160)}


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_passages_are_cut_out(docs, corpus, batches):
    first = {}
    rows = sorted((i, (t or "").encode()) for i, t, _ in corpus)
    for i, text in rows:
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    out = {r["doc_id"]: r for r in suffix_index.drop_repeated_passages(docs, batches=batches).collect()}
    assert len(out) == len(corpus)
    for i, text in rows:
        gone = set()
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone.update(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        assert (out[i]["n_bytes"], out[i]["n_removed"], out[i]["n_spans"], bytes(out[i]["text"])) == (len(text), len(gone), spans, kept)


def test_hot_gram_is_scanned_in_parts(monkeypatch, spark):
    monkeypatch.setattr(suffix_index, "ROWS", 10)
    import pyarrow as pa

    whole, doc = np.repeat([1, 2, 3], 20), np.tile(np.arange(20), 3)
    rows = {"gram": np.full(60, 5), "whole": whole, "doc_id": doc, "place": doc * 0 + 1}
    parts = [pa.RecordBatch.from_pydict({k: v[i : i + 7] for k, v in rows.items()}) for i in range(0, 60, 7)]
    out = [r for b in suffix_index._scan(iter(parts), -1) for r in b.to_pylist()]
    assert sorted((r["doc_id"], r["open"]) for r in out) == sorted((d, d == 0) for d in doc.tolist())


def brute_overlap(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        m = min(10, len(item))
        windows = {tuple(item[i : i + m]) for i in range(len(item) - m + 1)} if m else set()
        for i in range(len(own) - m + 1):
            if m and tuple(own[i : i + m]) in windows:
                hit |= set(range(i, i + m))
                names |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(names)


def test_benchmark_passages_are_found(spark, docs, corpus):
    texts = {i: t for i, t, _ in corpus}
    long = next(t for t in texts.values() if len((t or "").split()) > 60).split()
    items = [(1, " ".join(long[10:40])), (2, " ".join(long[5:15]).upper()), (3, " ".join(long[20:23])), (4, None), (5, "--"), (1, "12"), (None, "ba-ko")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    out = {r["doc_id"]: r for r in decontaminate.benchmark_overlap(docs, bench).collect()}
    for i, text in texts.items():
        assert (out[i]["n_words"], out[i]["n_hit"], out[i]["items"]) == brute_overlap(text, items), i
    assert sum(r["n_hit"] > 0 for r in out.values()) > 2


def test_empty_tables_stay_empty(spark, empty, docs):
    bench = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert suffix_index.drop_repeated_passages(empty).count() == 0
    assert decontaminate.benchmark_overlap(empty, bench).count() == 0
    clean = decontaminate.benchmark_overlap(docs, bench.limit(0))
    assert clean.filter(F.col("n_hit") > 0).count() == 0 and clean.count() == docs.count()


def test_passages_too_long_to_be_told_apart_are_refused(docs):
    with pytest.raises(ValueError, match="length"):
        decontaminate.benchmark_overlap(docs, docs, item_id_col="doc_id", length=decontaminate.LONGEST + 1)


def test_documents_enter_the_passage_index_in_several_batches(spark, tmp_path, monkeypatch):
    # Texts made up for the test: each document repeats a passage of the one before.
    passages = [c * 60 for c in "abcdefg"]
    docs = [(i, passages[i] + passages[i + 1]) for i in range(6)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    stored, stage = [], suffix_index.stage
    monkeypatch.setattr(suffix_index, "stage", lambda df, label: stored.append(label) or stage(df, label))
    lost = {r["doc_id"]: r["n_removed"] for r in jobs.documents_without_repeated_passages(spark, str(tmp_path)).collect()}
    assert lost == {0: 0} | {i: 60 for i in range(1, 6)}
    assert stored.count("suffixes") >= 2  # tables that later batches were compared with
