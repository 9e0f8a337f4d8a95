"""Outliers and ranked search against plain Python, on rows made up for the tests."""

import math
import random
import re
import unicodedata
from collections import Counter
from statistics import median

from tenderlake.operators import outliers, relevance


def test_values_far_from_the_median(spark):
    rng = random.Random(4)
    rows = [(f"g{i % 40}", rng.choice([1.0, 2.5, 1e-3, 7e5, rng.random() * 100])) for i in range(3000)]
    rows += [("even", v) for v in (1.0, 1.0, 3.0, 20.0)] + [("one", 5.0), ("same", 2.0), ("same", 2.0), ("huge", 1e308), ("huge", 1.0)]
    rows += [("even", None), ("even", 0.0), ("even", -9.0), (None, 3.0)]
    groups = {}
    for key, value in rows:
        if value is not None and value > 0:
            groups.setdefault(key, []).append(value)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, key string, value double")
    found = {r["key"]: r for r in outliers.group_medians(df.filter("value > 0")).collect()}
    expected = {k: median(v) for k, v in groups.items() if k is not None}
    assert {k: r["median"] for k, r in found.items() if k is not None} == expected
    far = outliers.far_from_median(df, "key", "value").collect()
    assert sorted(r["id"] for r in far) == [
        i for i, (k, v) in enumerate(rows) if k in expected and v and v > 0 and (v >= 10 * expected[k] or 10 * v <= expected[k])]
    assert all(r["n"] == len(groups[r["key"]]) for r in far)


def _words(text):
    text = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn").lower()
    return re.findall(r"[^\W_]+", text)


def test_ranking_by_words(spark):
    rng = random.Random(9)
    vocabulary = ["strada", "Città", "città", "scuola", "SCUOLA", "ponte_nuovo", "x2", "²", "雲", "e", "Ø", ""]
    texts = [(f"k{i:03}", " ".join(rng.choices(vocabulary, k=rng.randrange(9)))) for i in range(300)] + [("none", None)]
    searches = [(1, "CITTA strada"), (2, "scuola, scuola"), (3, "!?"), (4, "ponte"), (5, "absent strada"), (6, None), (7, "strada città")]
    found = relevance.rank_by_words(
        spark.createDataFrame(texts, "key string, text string"), spark.createDataFrame(searches, "search_id int, text string"))
    counts = {k: Counter(_words(t)) for k, t in texts}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    expected = []
    for number, text in searches:
        wanted, scored = set(_words(text)), []
        held = {w: sum(w in c for c in counts.values()) for w in wanted}
        for key, c in counts.items():
            if wanted and all(c[w] for w in wanted):
                score = sum(
                    math.log(1 + (len(counts) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
                    for w in wanted)
                scored.append((-round(score, 6), key))
        expected += [(number, i, key, -s) for i, (s, key) in enumerate(sorted(scored)[:10], start=1)]
    assert sorted(map(tuple, found.collect())) == expected and {r[0] for r in expected} == {1, 2, 4, 7}
