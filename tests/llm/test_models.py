"""Packing round trips, fingerprints, URL rules, and held-out accuracy of the trained models."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import fingerprints, language_id, packing, quality, recurrent_lm, url_filter

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("size, run_docs", [(64, 5000), (64, 3), (4096, 5000)])
def test_packing_keeps_every_token_once(docs, corpus, size, run_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, TOKENIZER, size=size, run_docs=run_docs).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text, _ in corpus:
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own]).tolist()][:-1]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == [0, *ends][:-1]
        assert ends[-1] <= size and ends[-1] & (ends[-1] - 1) == 0  # full, or a power of two


def test_packing_chooses_the_level_with_the_least_squares():
    closed = []
    packer = packing.SumOfSquares(10, closed.append)
    for doc, n in enumerate([4, 4, 6, 7, 3]):
        packer.add(doc, b"\0\0\0\0" * n)
    # 4 and 4 share a window, as two windows at one level would square to four; 3 fills up the 7
    assert [[p[0] for p in window] for window in closed] == [[3, 4]]
    assert packer.levels.tolist() == [0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0]


def test_anchors_are_the_same_wherever_a_passage_stands(spark):
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    rows = [("a", passage), ("b", f"other words before {passage} and after"), ("c", None), ("d", "")]
    df = spark.createDataFrame(rows, "k string, text string").select(
        "k", fingerprints.anchors(F.col("text")).alias("a"), fingerprints.sketch(F.col("text")).alias("s"))
    out = {r["k"]: r for r in df.collect()}
    inside = {(a["pos"] - len("other words before "), a["anchor"]) for a in out["b"]["a"]}
    assert {(a["pos"], a["anchor"]) for a in out["a"]["a"]} <= inside and len(out["a"]["a"]) > 20
    assert out["c"]["s"] == out["d"]["s"] and len(out["c"]["s"]) == 1
    both = df.filter("k = 'a'").select(F.col("s").alias("x")).crossJoin(df.select("k", "s"))
    near = {r["k"]: r["n"] for r in both.select("k", fingerprints.likeness(F.col("x"), F.col("s")).alias("n")).collect()}
    assert near["a"] == 1 and near["b"] > 0.7 and near["c"] == 0


def test_texts_without_spaces_have_anchors(spark):
    # made-up text; the passage lies across the border of two parts
    text = "".join(chr(0x4E00 + i * i * 7 % 4999) for i in range(fingerprints.PART + 2000))
    start = fingerprints.PART - 500
    rows = [("whole", text), ("passage", text[start : start + 1000]), ("edited", text[start : start + 500] + text[:500])]
    df = spark.createDataFrame(rows, "k string, text string").select(
        "k", fingerprints.anchors(F.col("text")).alias("a"), fingerprints.sketch(F.col("text")).alias("s"))
    out = {r["k"]: {(a["pos"], a["anchor"]) for a in r["a"]} for r in df.collect()}
    assert {(p + start, a) for p, a in out["passage"]} == {(p, a) for p, a in out["whole"] if start <= p <= start + 1000 - fingerprints.K}
    both = df.filter("k = 'passage'").select(F.col("s").alias("x")).crossJoin(df.filter("k = 'edited'"))
    assert 0.15 < both.select(fingerprints.likeness(F.col("x"), F.col("s"))).first()[0] < 0.55


def test_url_rules_and_model(spark):
    rules = [("allow", "com/"), ("block", "shop.com/buy/"), ("block", "biz/")]
    rows = [(f"http://s{i}.com/a/{i}", "com/") for i in range(60)] + [(f"http://s{i}.biz/?p={i}&q=1", None) for i in range(60)]
    rows += [(f"https://x{i}.biz/cheap/{i}?a={i}", "biz/") for i in range(60)]
    rows += [("HTTP://Www.SHOP.com/buy/1#x", "shop.com/buy/"), ("http://notshop.com/buy/", "com/"), ("http://com", None), ("no scheme", None), (None, None)]
    pages = spark.createDataFrame(rows, "url string, expected string").withColumn("host", F.lit(1)).withColumn("label", F.lit("x"))
    out = url_filter.judge_urls(pages.union(pages.limit(3)), rules).collect()
    assert len(out) == len(rows) + 3
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    for r in out:
        if r["url"] is None or "://" not in r["url"]:
            assert (r["host"], r["path"], r["rule"]) == ("", "", None)
        elif not r["url"].count("/?"):
            assert r["rule"] == r["expected"] and (r["rule"] is None or r["verdict"] == verdicts[r["rule"]])
        assert r["verdict"] in ("allow", "block") and 0 <= r["score"] <= 1
    known = [r for r in out if r["rule"]]
    assert np.mean([(r["score"] > 0.5) == (r["verdict"] == "block") for r in known]) > 0.95
    unlisted = url_filter.judge_urls(pages, []).collect()
    assert {r["verdict"] for r in unlisted} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_languages_of_held_out_texts(docs, corpus, empty):
    model = language_id.train(docs.filter("doc_id % 2 = 0"))
    out = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    for i, text, lang in corpus:
        assert 0 <= out[i]["lang_score"] <= 1
        if not any(map(str.isalpha, text or "")):
            assert out[i]["lang_pred"] == "und"
        elif i < 120:
            assert out[i]["lang_pred"] == lang
    assert language_id.identify(empty, model).count() == 0
    nothing = language_id.identify(docs, language_id.train(empty))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_rare_languages_are_learnt_in_any_number_of_blocks(spark, docs, monkeypatch):
    # made-up texts in a third invented language, one in five hundred
    common = spark.range(998).selectExpr("id as doc_id", "concat(if(id % 2 = 0, 'ba ko lu mi re sa to vu ', 'wyng hoff jeck pidd '), id) as text", "if(id % 2 = 0, 'aa', 'dd') as lang")
    rare = spark.range(998, 1000).selectExpr("id as doc_id", "concat('xyr qum zeth gron plix drask ', id) as text", "'cc' as lang")
    labelled, asked = common.union(rare), rare.union(docs.select("doc_id", "text", "lang"))
    judge = lambda: sorted(language_id.identify(asked, language_id.train(labelled)).select("doc_id", "lang_pred", "lang_score", "lang_fit").collect(), key=lambda r: r["doc_id"])
    whole = judge()
    assert [r["lang_pred"] for r in whole[-2:]] == ["cc", "cc"]
    monkeypatch.setattr(language_id, "BLOCK", 1)
    for one, other in zip(whole, judge(), strict=True):
        assert one["lang_pred"] == other["lang_pred"] and one["lang_score"] == pytest.approx(other["lang_score"])
        assert one["lang_fit"] == other["lang_fit"] or one["lang_fit"] == pytest.approx(other["lang_fit"])


def test_quality_of_held_out_texts(docs, empty):
    labelled = docs.withColumn("label", F.when(F.col("lang") == "aa", 1).when(F.col("lang") == "bb", 0))
    model = quality.train(labelled.filter("doc_id % 2 = 0"))
    out = quality.score(labelled, model, name="score").collect()
    assert all(0 <= r["score"] <= 1 for r in out) and len(out) == docs.count()
    judged = [(r["score"] > 0.5) == (r["label"] == 1) for r in out if r["doc_id"] < 120 and r["doc_id"] % 2]
    assert np.mean(judged) > 0.95
    assert quality.score(empty, quality.train(labelled.limit(0))).count() == 0


def test_quality_scorer_adds_up_features():
    weights = np.random.default_rng(0).normal(size=quality.BUCKETS).astype(np.float32)
    text = b"one two two Three " * 5 + b"x" * 300
    at, share = quality.shares(text)
    expected = 1 / (1 + np.exp(-(weights[at] @ share + 0.3)))
    assert quality.Scorer(weights, 0.3).score(text) == pytest.approx(expected, abs=1e-5)


def test_quality_counts_the_whole_of_a_text_without_spaces():
    import zlib

    weights = np.random.default_rng(0).normal(size=quality.BUCKETS).astype(np.float32)
    text = "".join(chr(0x4E00 + i * i % 5000) for i in range(50_000)).encode()
    marked = b"<" + text + b">"
    own = [zlib.crc32(text)] + [zlib.crc32(marked[i : i + 3], 3) for i in range(len(marked) - 2)]
    expected = 1 / (1 + np.exp(-weights[np.array(own) % quality.BUCKETS].mean(dtype=float)))
    assert quality.Scorer(weights, 0.0).score(text) == pytest.approx(expected, abs=1e-7)
    at, share = quality.shares(text)
    assert weights[at] @ share == pytest.approx(np.log(expected / (1 - expected)), abs=1e-5)


def test_gradients_match_differences():
    model = recurrent_lm.RecurrentModel(np.array([0, 1, 1, 2, 2, 2]))
    model.p = {k: v.astype(np.float64) * 5 for k, v in model.p.items()}
    tokens, start = np.random.default_rng(0).integers(0, 6, (5, 3)), np.zeros((3, recurrent_lm.HIDDEN))
    _, gradients, _ = model.gradients(start.copy(), tokens)
    for name, weights in model.p.items():
        at = np.unravel_index(np.argmax(abs(gradients[name])), weights.shape)
        old, losses = weights[at], []
        for shift in (1e-4, -1e-4):
            weights[at] = old + shift
            losses.append(model.gradients(start.copy(), tokens)[2])
        weights[at] = old
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3)


def test_word_counts_and_likelihood(docs, corpus, empty):
    words = {i: (t or "").encode().lower().split() + [None] for i, t, _ in corpus}
    counts = defaultdict(int)
    for i in words:
        if i % 5:
            for w in words[i]:
                counts[w] += 1
    total, different = sum(counts.values()), len(counts)
    model = recurrent_lm.train(docs.filter("doc_id % 5 <> 0"), epochs=20)
    out = {r["doc_id"]: r for r in recurrent_lm.score_texts(docs, model).collect()}
    assert model.vocabulary.total == total and len(out) == len(corpus)
    for i, own in words.items():
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (different + 1))) for w in own)
        assert out[i]["base_score"] == pytest.approx(base) and out[i]["n_tokens"] == len(own)
        assert out[i]["n_known"] == sum(w in counts for w in own)
    held_out = [r for r in out.values() if r["doc_id"] < 120 and r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert recurrent_lm.score_texts(empty, model).count() == 0
    untaught = recurrent_lm.score_texts(docs, recurrent_lm.train(empty)).collect()
    assert all(r["n_known"] == 0 and np.isfinite(r["score"]) for r in untaught)


def test_recurrent_weights_are_fitted_on_every_text(spark):
    # made-up texts: "left" is always followed by "right"
    texts = spark.range(0, 6000, 1, 5).selectExpr("id as doc_id", "concat('left right w', id % 50) as text")
    model = recurrent_lm.train(texts)
    assert model.fitted_tokens == model.vocabulary.total == 4 * 6000
    again = recurrent_lm.train(texts)
    assert all((model.model.p[k] == again.model.p[k]).all() for k in model.model.p)


def test_runs_of_characters_are_counted_across_the_borders_of_parts(monkeypatch):
    text = "Über den Wolken, über 雲の上 " * 20
    whole = np.sort(language_id.ngram_buckets(text))
    monkeypatch.setattr(language_id, "SLICE", 7)
    parts = [language_id.ngram_buckets(*part) for part in language_id._parts(text.encode())]
    assert len(parts) > 50 and (np.sort(np.concatenate(parts)) == whole).all()


def test_every_word_of_a_long_training_text_counts():
    text = b"one two " * 150_000 + b"three " * 7
    at, share = quality.shares(text)
    once = 1 / (sum(n * len(quality.word_features(w)) for w, n in ((b"one", 150_000), (b"two", 150_000), (b"three", 7), (quality.AGAIN, 6))))
    assert share[at == quality.zlib.crc32(b"three") % quality.BUCKETS] == pytest.approx(7 * once, rel=1e-4)
