import random

import pytest

LANGS = {"aa": "ba ko lu mi re sa to vu", "bb": "xyr qum zeth gron plix drask wolt fyn"}


def prose(rng, lang, n):
    parts = LANGS[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text, lang) rows made up for the tests: prose in two invented languages, copies,
    near-copies, shared lines, odd and missing texts."""
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang = "aa" if i % 3 else "bb"
        lines = [prose(rng, lang, rng.randint(5, 40)).capitalize() for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            lines.insert(1, "  All rights of this page RESERVED here\t")
        rows.append((i, "\n".join(lines), lang))
    rows += [(200, rows[5][1], "aa"), (201, rows[5][1], "aa"), (202, rows[7][1] + " ba", "aa"), (203, None, None), (204, "", "aa")]
    rows += [(205, " \n\t", None), (206, "12 34", "aa"), (207, "ÉÀ É ñ " * 30, "bb"), (208, "a" * 5000, "aa"), (209, "ba " * 20000, "aa")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns that are named like columns of the operators."""
    from pyspark.sql import functions as F

    made = spark.createDataFrame(corpus, "doc_id bigint, text string, lang string").repartition(3)
    return made.select("*", *[F.col("doc_id").alias(c) for c in ("line", "fp", "h1", "n_lines", "text_key", "score", "row", "start")])


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
