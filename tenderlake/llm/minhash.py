"""Near-duplicates by Jaccard similarity of word shingles, found through paired MinHash bands.

A text's bands hold a few minimal hashes each.  A table's key joins two bands, and every pair
of bands makes a table: 20 bands of three hashes give 190 tables of six from 60 hashes instead
of 1140.  Texts that share a key in any table are candidates; these are compared on their full
sets of shingles.  At a similarity of 0.8 a link is missed when fewer than two bands agree,
about once in 75,000 times, and far less often above that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import id_and_bytes, slices
from tenderlake.llm.common import text_key
from tenderlake.llm.components import connected_components
from tenderlake.plans.context import stage

BANDS, ROWS = 20, 3
#: Texts, and shingles of them, that are compared with each other in one piece of work.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 21
#: Different shingles that a comparison looks at together.
COLUMNS = 4096

#: The query over ``documents`` in DuckDB's dialect, comparing all texts that share a shingle.
MINHASH_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS w, generate_subscripts(words, 1) AS i FROM texts
), shingles AS (
  SELECT DISTINCT doc_id, s
  FROM (SELECT doc_id, n, i, concat_ws(' ', w, lead(w) OVER o, lead(w, 2) OVER o, lead(w, 3) OVER o) AS s
        FROM words WINDOW o AS (PARTITION BY doc_id ORDER BY i))
  WHERE i <= greatest(n - 3, 1)
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
  SELECT a.doc_id AS a, b.doc_id AS b
  FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id
  JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
  GROUP BY a.doc_id, b.doc_id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
), reached AS (
  SELECT doc_id AS a, doc_id AS b FROM sizes UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT d.doc_id, coalesce(n, 0) AS n_shingles, coalesce(low, d.doc_id) AS component_id, coalesce(low, d.doc_id) = d.doc_id AS kept
FROM documents d LEFT JOIN sizes USING (doc_id) LEFT JOIN (SELECT a AS doc_id, min(b) AS low FROM reached GROUP BY a) USING (doc_id)
"""

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[0]
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes | None, length: int = 4) -> tuple[np.ndarray, bytes]:
    """Hashes of a text's different shingles, sorted, and a digest of its words.

    Words are split at ASCII white space, with A-Z lower-cased.  Fewer words than ``length`` are
    one shingle; a text without words has none."""
    digest, before, found = xxhash.xxh3_128(), np.empty(0, np.uint64), []
    weights = np.array([pow(int(_ODD[1]), i + 1, 1 << 64) for i in range(length)], np.uint64)
    for part in slices(text):
        words = part.lower().split()
        digest.update(b" ".join(words) + b" " if words else b"")
        hashes = np.concatenate([before, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))])
        n = len(hashes) - length + 1
        if n > 0:
            found.append(np.unique(_mixed(sum(hashes[i : i + n] * weights[i] for i in range(length)))))
        before = hashes[max(0, n) :]
    if not found and len(before):
        found.append(_mixed((before * weights[: len(before)]).sum(keepdims=True) + np.uint64(len(before))))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64), digest.digest()


class Bands:
    """``count`` hashes of a set, each of ``rows`` minimal hashes."""

    def __init__(self, count: int = BANDS, rows: int = ROWS, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.shape = count, rows
        self.factor = rng.integers(0, 1 << 63, count * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = rng.integers(0, 1 << 63, count * rows, np.uint64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factor), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), COLUMNS):
            part = shingles[start : start + COLUMNS, None]
            lowest = np.minimum(lowest, ((part * self.factor + self.shift) >> np.uint64(20)).min(axis=0))
        bands = np.zeros(self.shape[0], np.uint64)
        for row in lowest.reshape(self.shape).T:
            bands = _mixed(bands * _ODD[2] + row)
        return bands.view(np.int64)


def _marked(docs: DataFrame, length: int) -> DataFrame:
    """Per row its id, text_key, number of shingles, digest of its words and bands."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands()
        for batch in batches:
            sizes, digests, found = [], [], []
            for text in batch["text"]:
                shingles, digest = shingle_set(text.as_py(), length)
                sizes.append(len(shingles))
                digests.append(digest)
                found.append(bands.of(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "words", "bands"])

    rows = id_and_bytes(docs, "doc_id", "text", text_key(F.col("text")).alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(mark, f"doc_id {kind}, text_key bigint, n_shingles bigint, words binary, bands array<bigint>")


def candidate_links(texts: DataFrame) -> DataFrame:
    """(a, b): texts that share a key with the first text of that key.  ``texts``: node, bands.

    Bands that no other text has are left out before they're paired, so most texts make no
    keys; a key's first text is found by a partial aggregate, and no key's texts are gathered."""
    bands = texts.select("node", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("place", "band").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    alive = bands.join(shared, ["place", "band"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "band"))).alias("bands"))
    pairs = F.flatten(F.transform("bands", lambda one, i: F.transform(
        F.slice("bands", i + 2, BANDS), lambda other: F.xxhash64(one, other))))
    keys = stage(alive.select("node", F.explode(pairs).alias("key")), "paired-bands")
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    return keys.join(first.drop("last"), "key").filter("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()


def linked_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest position that it reaches through sets alike to ``percent``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        both += held @ held.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(alike, True)
    lowest = np.arange(len(sets))
    while True:
        reached = np.where(alike, lowest[None, :], len(sets)).min(axis=1)
        reached = reached[reached]
        if (reached == lowest).all():
            return lowest
        lowest = reached


def _verified(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): links between the texts of each ``piece``, enough of them to connect what is alike."""

    def compare(piece: pa.Table) -> pa.Table:
        nodes = np.asarray(piece["node"])
        nodes, first = np.unique(nodes, return_index=True)
        sets = [shingle_set(piece["text"][int(i)].as_py(), length)[0] for i in first]
        lowest = linked_in_block(sets, percent)
        other = lowest != np.arange(len(nodes))
        return pa.table({"a": nodes[lowest[other]], "b": nodes[other]})

    return texts.select("node", "text", "piece").groupBy("piece").applyInArrow(compare, "a bigint, b bigint")


def _cut(texts: DataFrame, name: str) -> DataFrame:
    """Adds the number of blocks ``name``s that each family's texts make, and each text's own."""
    share = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = stage(texts.groupBy("family").agg(F.ceil(share).cast("bigint").alias(f"{name}s")), f"{name}s")
    return texts.join(sizes, "family").withColumn(name, F.pmod(F.xxhash64(F.lit(name), "node"), F.col(f"{name}s")))


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def confirmed_links(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links on full sets within families of candidates.  ``texts``: family, node, text, n_shingles.

    A family is cut into blocks of bounded size, and the texts of a block are compared with each
    other.  In a family of several blocks, all that this connects to its largest group is settled
    by it; only the other texts meet every block."""
    texts = _cut(texts, "block")
    links = stage(_verified(texts.withColumn("piece", F.xxhash64("family", "block")), length, percent), "links-in-blocks")
    large = stage(texts.filter("blocks > 1"), "large-families")
    if large.isEmpty():
        return links
    groups = large.select("family", "node").join(connected_components(links), "node", "left").select(
        "family", "node", F.coalesce("root", "node").alias("root"))
    groups = stage(groups, "groups-in-blocks")
    largest = groups.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    unsettled = groups.join(largest, "family").filter("root <> largest").select("node")
    others = _cut(large.join(unsettled, "node"), "part")
    parts = others.select("family", "parts").distinct()
    met = others.select("family", "part", _each("blocks").alias("block"), "node", "text").unionByName(
        large.join(parts, "family").select("family", _each("parts").alias("part"), "block", "node", "text"))
    return links.union(_verified(met.withColumn("piece", F.xxhash64("family", "part", "block")), length, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of ``length``-word shingles are alike to ``percent`` (Jaccard).

    Columns: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that the document
    reaches over links, its own included.  Words are split at ASCII white space, with A-Z
    lower-cased.  A text with fewer words is one shingle; texts without words, null ones included,
    are linked with nothing.  Repeated rows are returned as often as they occur.  Rows without an
    id take part, and get a null component only if no document with an id is in reach.  Other
    columns are not returned.

    Texts of the same words count once until the end, however many copies there are.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = stage(_marked(docs, length), "minhash-bands")
    one = F.struct("doc_id", "text_key")
    texts = marked.filter("n_shingles > 0").groupBy("words").agg(
        F.min("doc_id").alias("lowest"), F.min_by(F.struct("doc_id", "text_key", "n_shingles", "bands"), one).alias("first"))
    texts = stage(texts.select(F.monotonically_increasing_id().alias("node"), "words", "lowest", "first.*"), "different-texts")
    family = connected_components(candidate_links(texts))
    family = stage(family.union(family.select("root", "root").distinct()).toDF("node", "family"), "families")
    wanted = texts.select("node", "doc_id", "text_key", "n_shingles").join(family, "node")
    found = docs.withColumn("text_key", text_key(F.col("text"))).join(wanted.withColumnRenamed("doc_id", "id"), "text_key").filter(
        F.col("doc_id").eqNullSafe(F.col("id"))).select("family", "node", F.col("text").cast("binary").alias("text"), "n_shingles")
    linked = connected_components(confirmed_links(found, length, percent))
    rooted = texts.select("node", "words", "lowest").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stage(rooted, "linked-texts")
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"), F.count("*").alias("n")).filter("n > 1")
    components = rooted.join(lowest.drop("n"), "root", "left").select("words", F.coalesce("component_id", "lowest").alias("component_id"))
    return marked.join(components, "words", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
