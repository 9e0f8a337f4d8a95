"""Ranks documents for many search texts at once, with bit-sliced Bloom signatures.

A block of documents has one bit row per signature position and one bit column per document.
The rows that a term hashes to, and'ed, show every document that holds the term, and a few
that don't.  Further rows show which documents hold it often.  So the terms' weights, summed
up over these rows, bound each document's score from above, and only documents whose bound
reaches the best scores so far are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.llm.batches import groups, id_and_bytes, slices
from tenderlake.plans.context import stage

#: Different terms of search texts that one pass over the documents looks for, at most.
TERMS_PER_PASS = 200_000
#: Bytes of texts that are looked at as one chunk; a longer text stands alone.
CHUNK_BYTES = 8 << 20
#: A term has signature bits for holding it at least so many times.
TIMES = (1, 2, 3, 5, 9)
#: Bits that a term sets for each of these, and signature bits per term of the longest document.
HASHES, BITS_PER_TERM = 3, 12

#: The query over ``documents`` and ``benchmark`` in DuckDB's dialect.
RANKED_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), found AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM found GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS all_terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM found, corpus GROUP BY term, n_docs
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // all_terms))))::BIGINT AS score
  FROM wanted JOIN found USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def count_terms(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs: letters, digits and all beyond ASCII, A-Z lower-cased."""
    if text is None or len(text) <= CHUNK_BYTES:
        return Counter((text or b"").translate(_SEPARATORS).split())
    found: Counter[bytes] = Counter()
    for part in slices(text.translate(_SEPARATORS)):
        found.update(part.split())
    return found


def hashes_of(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def share(times, norm):
    """What a term that occurs ``times`` times adds to a score, per unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


class SearchText:
    """One search text's terms with their weights, and where signatures hold them."""

    def __init__(self, number: int, weights: dict[bytes, int]):
        self.number, self.terms = number, list(weights.items())
        self.weights = np.array(list(weights.values()), np.float64)
        hashes = hashes_of(list(weights))
        levels = [marks(hashes, level) for level in range(len(TIMES))]
        self.marks = np.stack([np.concatenate(rows) for rows in zip(*levels, strict=True)])

    def score(self, held: dict[bytes, int], norm: int) -> int:
        return sum(w * share(held[t], norm) for t, w in self.terms if t in held)


def marks(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    """Per hash function a number for each term held at least ``TIMES[level]`` times."""
    odd = [2 * (HASHES * level + i) + 0x9E3779B97F4A7C15 for i in range(HASHES)]
    return [(hashes * np.uint64(o)) >> np.uint64(20) for o in odd]


class Signatures:
    """Bit-sliced signatures of documents, given as hashes and counts of their terms."""

    def __init__(self, hashes: list[np.ndarray], times: list[np.ndarray], norms: list[int]):
        self.n = len(hashes)
        self.bits = np.uint64(BITS_PER_TERM * max(map(len, hashes)) + 1)
        bits = np.zeros((int(self.bits), self.n), bool)
        owner = np.repeat(np.arange(self.n), [len(h) for h in hashes])
        terms, counts = np.concatenate(hashes), np.concatenate(times)
        for level, least in enumerate(TIMES):
            often = counts >= least
            for numbers in marks(terms[often], level):
                bits[numbers % self.bits, owner[often]] = True
        self.rows = np.packbits(bits, axis=1)
        # what holding a term at each level can add: no more than just below the next level, or than ever
        norm = np.array(norms, np.int64)
        most = [share(t - 1, norm) for t in TIMES[1:]] + [np.full(self.n, 1_000_000)]
        self.gains = np.diff(np.array(most, np.float64), axis=0, prepend=0)

    def bounds(self, wanted: SearchText) -> np.ndarray:
        """For each document a score that its own doesn't exceed."""
        held = np.bitwise_and.reduce(self.rows[wanted.marks % self.bits], axis=0)
        held = np.unpackbits(held, axis=1, count=self.n).reshape(len(TIMES), len(wanted.terms), self.n)
        return (np.matmul(wanted.weights, held.astype(np.float64)) * self.gains).sum(axis=0)


class Best:
    """The ``k`` best documents so far; of equal scores the smallest ids are best."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    @property
    def least(self) -> int:
        """The score that a document has to reach."""
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def add(self, score: int, doc_id: int | None) -> None:
        entry = (score, -math.inf if doc_id is None else -doc_id)
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, entry)
        else:
            heapq.heappushpop(self.heap, entry)


def by_size(found: list[tuple]) -> Iterator[list[tuple]]:
    """Documents in runs of similar numbers of terms, so that few signature bits stay unused."""
    classes: dict[int, list[tuple]] = {}
    for doc in found:
        classes.setdefault(len(doc[1]).bit_length() // 2, []).append(doc)
    yield from classes.values()


def _statistics(texts: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, all their terms, and how many documents hold each wanted term."""
    terms = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = all_terms = 0
        holding: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = count_terms(text.as_py())
                n_docs += bool(found)
                all_terms += found.total()
                holding.update(found.keys() & terms.value)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding], pa.binary()), pa.array([n_docs, *holding.values()], pa.int64()),
             pa.array([all_terms, *[0] * len(holding)], pa.int64())], ["term", "docs", "terms"])

    counted = texts.mapInArrow(count, "term binary, docs bigint, terms bigint")
    found = {r[0] and bytes(r[0]): r[1:] for r in counted.groupBy("term").agg(F.sum("docs"), F.sum("terms")).collect()}
    n_docs, all_terms = found.pop(None, (0, 0))
    return n_docs, all_terms, {term: docs for term, (docs, _) in found.items()}


def _search(texts: DataFrame, items: list[set[bytes]], k: int) -> DataFrame:
    """(item, doc_id, score): each partition's ``k`` best documents per item, given by number."""
    n_docs, all_terms, holding = _statistics(texts, set().union(*items))
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    known = [{t: weights[t] for t in sorted(terms) if weights.get(t)} for terms in items]
    shared = texts.sparkSession.sparkContext.broadcast((n_docs, all_terms, known))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, all_terms, known = shared.value
        searches = [(SearchText(item, terms), Best(k)) for item, terms in enumerate(known) if terms]
        wanted = {t for terms in known for t in terms}
        for batch in batches:
            for doc_ids, chunk in groups(batch, CHUNK_BYTES):
                found = []
                for doc_id, text in zip(doc_ids, chunk, strict=True):
                    if terms := count_terms(text):
                        norm = 50 + 50 * terms.total() * n_docs // all_terms
                        times = np.fromiter(terms.values(), np.int64, len(terms))
                        found.append((doc_id, hashes_of(terms), times, norm, {t: terms[t] for t in terms.keys() & wanted}))
                for docs in by_size(found):
                    signatures = Signatures([d[1] for d in docs], [d[2] for d in docs], [d[3] for d in docs])
                    for search, best in searches:
                        bounds = signatures.bounds(search)
                        left = np.flatnonzero(bounds >= best.least)
                        for i in left[np.argsort(-bounds[left])]:
                            if bounds[i] < best.least:
                                break
                            doc_id, _, _, norm, held = docs[i]
                            if (score := search.score(held, norm)) >= best.least:
                                best.add(score, doc_id)
        rows = [(s.number, None if i == -math.inf else -i, score) for s, best in searches for score, i in best.heap]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return texts.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each search text.  ``items``: item_id, text.

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A term counts more the fewer
    documents hold it, and more the more often a document does, less so in long documents.
    Documents without a term of the search text are not listed; equal scores are ranked by id, a
    missing id last.  Ids are whole numbers.  Repeated rows of ``docs`` are documents of their own;
    rows of ``items`` that share an id are one search text.  Null and empty texts have no terms.
    Extra columns are left aside.

    Search texts are dealt into passes with about ``TERMS_PER_PASS`` terms each at most, which
    bounds what is broadcast.  Each pass reads the documents twice and shuffles only the best.
    """
    spark = docs.sparkSession
    texts = id_and_bytes(docs, id_col, text_col)
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    most_terms = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    passes = int(most_terms // TERMS_PER_PASS) + 1
    ids = items.select("item_id").schema
    found = spark.createDataFrame([], "rank int, doc_id bigint, score bigint").select(F.lit(None).cast(ids[0].dataType).alias("item_id"), "*")
    for number in range(passes):
        terms: dict = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            terms.setdefault(item_id, set()).update(count_terms(text and bytes(text)))
        if not terms:
            continue
        names = spark.createDataFrame(list(enumerate(terms)), T.StructType([T.StructField("item", T.LongType()), ids[0]]))
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(texts, list(terms.values()), k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found = found.union(stage(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"), "best-documents"))
    return found
