"""The cleaning pipeline keeps clean documents and drops what each stage is for."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, corpus, tmp_path):
    docs = spark.createDataFrame(corpus, "doc_id bigint, text string, lang string")
    docs = docs.withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text").cast("bigint"))
    leaked = next(t for i, t, _ in corpus if i == 11).split()[:12]
    os.makedirs(tmp_path / "tables")
    docs.write.parquet(str(tmp_path / "tables/documents.parquet"))
    spark.createDataFrame([(1, " ".join(leaked))], "item_id bigint, text string").write.parquet(str(tmp_path / "tables/benchmark.parquet"))
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path / "tables"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {203, 204, 205, 206} & kept["language_id"] == set() and set(range(120)) <= kept["language_id"]
    assert kept["line_dedup"] == kept["language_id"]
    # of three copies the last one keeps its lines; the others, now empty, are near-copies of each other
    assert 201 in kept["near_duplicates"] and 200 not in kept["near_duplicates"]
    assert 202 not in kept["near_duplicates"] and 7 in kept["near_duplicates"]
    assert kept["near_duplicates"] - kept["decontamination"] == {11}
    packed = corpus_pipeline.run(spark, str(tmp_path / "tables"))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept["decontamination"]


def test_texts_in_a_language_that_no_label_teaches_are_dropped(spark, corpus):
    rng = random.Random(1)
    # made-up texts without a label, in a third invented language and in Greek letters
    strange = [(1000 + i, " ".join(rng.choice("hapi wendo jukk offri tchesk".split()) for _ in range(80)), None) for i in range(20)]
    strange.append((1020, "αβγδε ζηθικ λμνξο πρστυ " * 20, None))
    unlabelled = [(2000 + i, t, None) for i, t, _ in corpus[:20]]
    docs = spark.createDataFrame(corpus + strange + unlabelled, "doc_id bigint, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert not {i for i in kept if 1000 <= i < 2000}
    assert all(kept[i] == kept[2000 + i] == corpus[i][2] for i in range(20))
