"""Allows or blocks web pages by their URL: listed rules first, a trained model for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.common import ascii_lower
from tenderlake.plans.context import stage

LEXICAL = ["n_chars", "host_chars", "depth", "digits", "entropy", "n_params", "labels"]
SUFFIX = ["top_share", "top_seen", "domain_share", "domain_seen"]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null.

    A rule is a host, directly followed by the start of a path (``example.com/en/``).  It
    fits its host and all subdomains.  Of equally long rules the first in text order wins."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the ``LEXICAL`` numbers and the keys of the host's last one and two labels."""
    chars = lambda pattern: F.regexp_count("url", F.lit(pattern)).cast("double")
    n = F.greatest(F.length("url"), F.lit(1)).cast("double")
    plain = F.regexp_replace("url", r"[^\x00-\x7F]", "\x7f")  # at most 128 different characters
    share = lambda c: (n - F.length(F.replace(plain, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(plain, "")), F.lit(0.0), lambda a, c: a + F.when(
        share(c) > 0, -share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.select(
        "*",
        n.alias("n_chars"),
        F.length("host").cast("double").alias("host_chars"),
        (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        (chars("[0-9]") / n).alias("digits"),
        entropy.alias("entropy"),
        chars(r"[?&][^?&#=]+=").alias("n_params"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.xxhash64(F.substring_index("host", ".", -1)).alias("top"),
        F.xxhash64(F.substring_index("host", ".", -2)).alias("domain"),
    )


def _with_suffix_shares(urls: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    """Adds how often labelled URLs with the same last labels are blocked, and how many there are."""
    for key, table in shares.items():
        # one row per suffix of the training sample, so never more than its size
        urls = urls.join(F.broadcast(table), key, "left").fillna({f"{key}_share": 0.5, f"{key}_seen": 0.0})
    return urls


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", max_training_urls: int = 20_000,
    trees: int = 20, depth: int = 4, seed: int = 7,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (likelihood of ``block``).

    ``rules`` are (``allow`` or ``block``, host and path).  URLs that a rule fits take its
    verdict and serve as labelled examples for gradient-boosted trees, which judge all others
    by length, depth, share of digits, entropy, parameters and how labelled URLs with the same
    host suffix fare.  About ``max_training_urls`` different labelled URLs, chosen by hash, are
    used: half for the suffix statistics and half for the trees, so that no example sees its
    own label.  With fewer than two labelled URLs in either half, the rest is allowed.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is judged
    like any other.  Repeated rows are judged alike and train once.  Input columns named like
    an output are replaced.
    """
    outputs = ["host", "path", "rule", "verdict", "score"]
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row")
    base = pages.select(rest, url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    base = base.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))

    labelled = base.filter("match is not null").groupBy("url", "host", "path").agg(
        F.max(F.when(F.col("match.verdict") == "block", 1.0).otherwise(0.0)).alias("label"))
    share = min(1.0, max_training_urls / max(1, labelled.count()))
    sample = stage(
        lexical_features(labelled.filter(F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1 << 30)) < int(share * (1 << 30)))),
        "labelled-urls",
    )
    half = F.pmod(F.xxhash64(F.lit(seed + 1), "url"), F.lit(2))
    shares = {
        key: sample.filter(half == 0).groupBy(key).agg(
            ((F.sum("label") + 1) / (F.count("*") + 2)).alias(f"{key}_share"), F.count("*").cast("double").alias(f"{key}_seen"))
        for key in ("top", "domain")
    }
    shares = {key: stage(table, "url-suffixes") for key, table in shares.items()}
    vectors = VectorAssembler(inputCols=LEXICAL + SUFFIX, outputCol="features")
    train = sample.filter(half == 1)
    if train.count() < 2 or sample.filter(half == 0).isEmpty():
        judged = base.withColumn("score", F.lit(0.0))
    else:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(vectors.transform(_with_suffix_shares(train, shares)))
        numbers = _with_suffix_shares(lexical_features(base), shares)
        judged = model.transform(vectors.transform(numbers)).withColumn("score", vector_to_array("probability")[1])
    by_model = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in outputs], "host", "path",
        F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_model).alias("verdict"), "score",
    )
