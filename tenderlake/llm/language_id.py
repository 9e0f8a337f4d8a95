"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.llm.batches import SLICE, groups, id_and_bytes
from tenderlake.plans.context import stage

BUCKETS = 1 << 15
#: Languages that a task knows at a time; more are scored in turn, block by block.
BLOCK = 200
#: How far a text's mean log-probability per n-gram may be below what is usual in its language.
SLACK, LABELLED_SLACK = 0.3, 1.5


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_buckets(text: str, before: str = "") -> np.ndarray:
    """Buckets of all runs of one, two and three characters that end in ``text``, lower-cased;
    they may begin in ``before``, the two characters that precede it."""
    seen = len(before.lower())
    codes = np.frombuffer((before.lower() + text.lower()).encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    out, h = [], np.zeros(len(codes), np.uint32)
    for n in range(3):
        h = (h[: len(codes) - n] * np.uint32(0x01000193)) ^ codes[n:]
        out.append((h[max(0, seen - n) :] * np.uint32(0x9E3779B1)) >> np.uint32(17))
        if len(h) < 2:
            break
    return np.concatenate(out)


def _parts(text: bytes) -> Iterator[tuple[str, str]]:
    """The text in parts of bounded size, each with the two characters before it."""
    whole = text.decode("utf-8", "replace")
    for i in range(0, len(whole), SLICE):
        yield whole[i : i + SLICE], whole[max(0, i - 2) : i]


def count_ngrams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, docs, counts): how often each bucket occurs in each language's texts; counts are
    added up within each partition before they are shuffled, one row per language and bucket."""
    schema = "lang string, bucket int, n bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for langs, texts in groups(batch):
                for lang, text in zip(langs, texts, strict=True):
                    total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for part in _parts(text or b""):
                        total += np.bincount(ngram_buckets(*part), minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                ["lang", "bucket", "n"])

    return id_and_bytes(docs, lang_col, text_col).mapInArrow(count, schema).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


#: What a block says of a text; the greatest ``top`` wins.
FOUND = T.StructType([T.StructField(c, T.DoubleType()) for c in ("top", "all", "fit")] + [T.StructField("lang", T.StringType())])


class LanguageModel:
    """Log-probabilities of each bucket in each language, smoothed by one."""

    def __init__(self, languages: list[str], priors: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.priors = np.log(priors)
        p = counts + 1.0
        self.log_p = np.ascontiguousarray(np.log(p / p.sum(axis=1, keepdims=True)).T.astype(np.float32))

    def predict(self, text: bytes | None) -> tuple[float, float, float, str] | None:
        """Log-probability of the text with its most likely language, the same summed over all
        languages, the mean per n-gram in that language, and its name; None without a letter."""
        total, size, letters = self.priors.copy(), 0, False
        for part, before in _parts(text or b""):
            letters = letters or has_letter(part)
            found = ngram_buckets(part, before)
            size += len(found)
            at, n = np.unique(found, return_counts=True) if len(part) > 50_000 else (found, None)
            total += self.log_p[at].sum(axis=0, dtype=np.float64) if n is None else n @ self.log_p[at].astype(np.float64)
        if not letters:
            return None
        best = int(np.argmax(total))
        top = float(total[best])
        return top, top + float(np.log(np.exp(total - top).sum())), (top - float(self.priors[best])) / size, self.languages[best]


class Languages:
    """All learnt languages with their shares of the labelled documents, and the stored n-gram counts."""

    def __init__(self, shares: list[tuple[str, float]], counts: DataFrame):
        self.shares, self.counts = shares, counts

    def blocks(self) -> Iterator[LanguageModel]:
        """Models of ``BLOCK`` languages each, built one at a time."""
        for i in range(0, len(self.shares), BLOCK):
            languages, priors = zip(*self.shares[i : i + BLOCK], strict=True)
            index = {lang: k for k, lang in enumerate(languages)}
            counts = np.zeros((len(languages), BUCKETS))
            for r in self.counts.filter(F.col("lang").isin(*languages)).toLocalIterator():
                counts[index[r["lang"]], r["bucket"]] = r["n"]
            yield LanguageModel(list(languages), np.array(priors), counts)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Learn every language of the rows of ``docs`` whose language and text aren't null."""
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    found = labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).orderBy("lang").collect()
    n = sum(r["n"] for r in found)
    return Languages([(r["lang"], r["n"] / n) for r in found], stage(count_ngrams(labelled, text_col, lang_col), "language-ngrams"))


def identify(docs: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` (0 to 1, against the other learnt languages) and ``lang_fit``
    (mean log-probability per n-gram in that language), replacing input columns of those names.

    A text that is null or has no letter is ``und`` with score 0 and no fit, as is every text if
    nothing was learnt.  Repeated rows are judged alike; an empty table stays empty."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_fit")]
    judged = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.col(text_col).cast("binary").alias("text"))
    names: list[str] = []
    for block in model.blocks():
        if names:
            judged = stage(judged, "language-scores")  # so that a task holds one block only
        names.append(f"found{len(names)}")
        judged = judged.select("*", _predictor(docs.sparkSession.sparkContext.broadcast(block))("text").alias(names[-1]))
    if not names:
        best, score = F.lit(None).cast(FOUND), F.lit(0.0)
    else:
        best = F.array_max(F.array(*names))
        score = 1 / sum((F.exp(F.col(c)["all"] - best["top"]) for c in names), F.lit(0.0))
    return judged.select(
        *[F.col("row")[c].alias(c) for c in kept], F.coalesce(best["lang"], F.lit("und")).alias("lang_pred"),
        F.coalesce(score, F.lit(0.0)).alias("lang_score"), best["fit"].alias("lang_fit"))


def explained(found: DataFrame, lang_col: str = "lang") -> DataFrame:
    """The rows of ``found``, a stored result of ``identify`` on the training texts and maybe others,
    that are in the language they were given.

    ``lang_score`` only compares the learnt languages and is near 1 for texts in any other one, too.
    So ``lang_fit`` is held against the texts that the language was learnt from: it may be ``SLACK``
    below all but the worst hundredth of them, or ``LABELLED_SLACK`` if the text's label agrees."""
    agrees = F.col(lang_col).eqNullSafe(F.col("lang_pred"))
    usual = found.filter(agrees & F.col("lang_fit").isNotNull()).groupBy(F.col("lang_pred").alias("least_of")).agg(
        F.percentile_approx("lang_fit", 0.01, 10_000).alias("least_fit"))
    slack = F.when(agrees, LABELLED_SLACK).otherwise(SLACK)
    return found.join(F.broadcast(usual), F.col("lang_pred") == F.col("least_of")).filter(
        F.col("lang_fit") >= F.col("least_fit") - slack).select(found.columns)


def _predictor(shared: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf(FOUND)
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) or (None,) * 4 for t in texts]
        return pd.DataFrame(found, columns=FOUND.names).astype({"top": float, "all": float, "fit": float})

    # A filter on the result would otherwise be moved before this step and judge each text a second time.
    return predict.asNondeterministic()
