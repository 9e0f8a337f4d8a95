"""Near-duplicates by 64-bit SimHash fingerprints, found through the binary Golay code.

Any 23-bit word lies within three bits of exactly one of the code's 4096 codewords.  Take
as its keys that codeword and, where it is three bits away, the five at four bits: then two
words that differ in at most two bits always share a key.  A fingerprint is cut into four
segments of 16 bits, filled up with zeros.  Of four differing bits,

* either two segments have none: a key for each pair of equal segments;
* or one has none and all others one or two: that segment and the next one's codewords;
* or all have one each: the first segment's codewords and equal halves of the next two.

So each link within four bits shares a key of at least 28 bits, and only fingerprints that
share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import slices
from tenderlake.llm.components import connected_components
from tenderlake.plans.context import stage

MAX_BITS = 4
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
#: Fingerprints that are compared in one piece of work; larger buckets are cut into blocks.
BLOCK = 4096


@lru_cache(maxsize=1)
def near_codewords() -> np.ndarray:
    """For each 16-bit word the numbers of its one or six near codewords; -1 fills the rest."""

    def syndrome(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
        return words

    errors = np.full((2048, 6), -1)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            at = int(syndrome(np.array(error)))
            if weight < 4 or int(errors[at, 0]).bit_count() == 3:
                errors[at, filled[at]] = error
                filled[at] += 1
    words = np.arange(1 << 16)[:, None]
    found = errors[syndrome(words[:, 0])]
    return np.where(found >= 0, (words ^ found) >> 11, -1)


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) for all keys of unsigned 64-bit ``fingerprints``."""
    parts = [(fingerprints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    near = near_codewords()
    keys = [(i * 4 + j << 40 | parts[i] << 16 | parts[j])[:, None] for i, j in combinations(range(4), 2)]
    for i in range(4):
        code = near[parts[(i + 1) % 4]]
        keys.append(np.where(code >= 0, 16 + i << 40 | parts[i][:, None] << 12 | code, -1))
    code = near[parts[0]]
    for i, j in ((0, 0), (0, 8), (8, 0), (8, 8)):
        halves = (parts[1] >> i & 0xFF) << 8 | (parts[2] >> j & 0xFF)
        keys.append(np.where(code >= 0, 32 + i + j // 8 << 40 | halves[:, None] << 12 | code, -1))
    table = np.concatenate(keys, axis=1)
    at, column = np.nonzero(table >= 0)
    return at, table[at, column]


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """Bit by bit the majority of the XXH64 hashes (seed 42) of all runs of ``shingle`` words,
    A-Z lower-cased and joined by one space; fewer words are one run, no words give zero."""
    ones, n, tail = np.zeros(64, np.int64), 0, b""
    for part in slices(text):
        words = part.lower().split()
        line = b" ".join([tail, *words] if tail else words)
        ends = np.flatnonzero(np.frombuffer(line + b" ", np.uint8) == 32)
        if len(ends) < shingle:
            tail = line
            continue
        starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
        ends = ends.tolist()
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], 42) for s, e in zip(starts, ends[shingle - 1 :])], "<u8")
        ones += _set_bits(hashes)
        n += len(hashes)
        tail = line[starts[-(shingle - 1)] :] if shingle > 1 else b""
    if not n and tail:
        ones, n = _set_bits(np.array([xxhash.xxh64_intdigest(tail, 42)], "<u8")), 1
    return sum(1 << b for b in np.flatnonzero(2 * ones > n).tolist())


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return total


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; labels point to the smallest member."""
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up


def _links(run: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``MAX_BITS`` bits among rows of equal ``run`` (sorted), as few as connect
    all that are connected there."""
    labels = np.arange(len(run))
    at, step, held, size = np.arange(len(run)), 1, [], 0
    while True:
        at = at[at + step < len(run)]
        at = at[run[at] == run[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(fingerprints[at] ^ fingerprints[at + step]) <= MAX_BITS]
        held.append((close, close + step))
        size += len(close)
        if size > 1 << 20:
            _unite(labels, *map(np.concatenate, zip(*held)))
            held, size = [], 0
        step += 1
    if held:
        _unite(labels, *map(np.concatenate, zip(*held)))
    linked = np.flatnonzero((labels != np.arange(len(run))) & (fingerprints != fingerprints[labels]))
    return fingerprints[linked], fingerprints[labels[linked]]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fp"].to_numpy().view(np.uint64)
        at, keys = golay_keys(fingerprints)
        yield _batch(key=keys, fp=fingerprints[at])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, fp) come sorted by key.  Buckets of up to ``BLOCK`` fingerprints are compared
    and give links (block null); larger ones are passed on, cut into blocks."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    open_key, passed = None, 0

    def pass_on(fp: np.ndarray) -> pa.RecordBatch:
        nonlocal passed
        block = (np.arange(passed, passed + len(fp)) // BLOCK).astype(np.int64)
        passed += len(fp)
        return _batch(a=np.full(len(fp), open_key), b=fp, block=block)

    def flush(end: bool) -> Iterator[pa.RecordBatch]:
        nonlocal keys, prints, open_key, passed
        if not len(keys):
            return
        starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        sizes = np.diff(np.append(starts, len(keys)))
        last = len(starts) if end else len(starts) - 1
        small = np.repeat((sizes <= BLOCK) & (keys[starts] != (open_key if open_key is not None else -1)) & (np.arange(len(starts)) < last), sizes)
        a, b = _links(keys[small], prints[small])
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int64())], ["a", "b", "block"])
        for i in np.flatnonzero((sizes > BLOCK) | (keys[starts] == (open_key if open_key is not None else -1))).tolist():
            if keys[starts[i]] != open_key:
                open_key, passed = int(keys[starts[i]]), 0
            yield pass_on(prints[starts[i] : starts[i] + sizes[i]])
        rest = len(keys) if end or keys[-1] == open_key else starts[-1]
        keys, prints = keys[rest:], prints[rest:]

    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["fp"].to_numpy().view(np.uint64)])
        if len(keys) > 1 << 18:
            yield from flush(False)
    yield from flush(True)


def _compare_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    fingerprints = pdf["b"].to_numpy().view(np.uint64)
    a, b = _links(np.zeros(len(fingerprints), int), fingerprints)
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints, column ``fp``, that connect all pairs within
    ``MAX_BITS`` bits, directly or through others within the same distance."""
    keys = fingerprints.select("fp").mapInArrow(_keys_of, "key bigint, fp bigint")
    found = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "a bigint, b bigint, block bigint")
    found = stage(found, "golay-buckets")
    large = found.filter("block is not null")
    blocks = large.groupBy("a").agg(F.max("block").alias("last")).withColumnRenamed("a", "key")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))
    pairs = large.join(blocks, large["a"] == blocks["key"]).select("key", "b", "block", other.alias("other")).select(
        "key", "b", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return found.filter("block is null").select("a", "b").union(
        pairs.groupBy("key", "i", "j").applyInPandas(_compare_blocks, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Per row of ``docs``: ``fingerprint`` (a long) and ``component_id``, the smallest document
    id that can be reached over links of at most ``MAX_BITS`` differing bits.

    Null texts and texts without words have fingerprint zero and are linked like any other.
    Equal fingerprints are one node, so copies never meet in pairs.  A null id keeps its row
    but names no component; a component of null ids only has a null one.  Repeated rows come
    back repeated; an empty table gives an empty one."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    own = stage(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col).cast("binary")).alias("fp")), "fingerprints")
    nodes = stage(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    roots = connected_components(fingerprint_links(nodes))
    named = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = stage(named, "fingerprint-roots")
    components = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stage(named.join(components, "root").select("fp", "component_id"), "fingerprint-components")
    return own.join(named, "fp").select(F.col("doc_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
