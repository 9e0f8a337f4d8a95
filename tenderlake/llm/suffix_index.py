"""Removes long passages that documents repeat from earlier ones, byte for byte.

The index is a family of sorted suffix tables.  Each new batch of documents gets a table of
its own, is compared with all tables there are in one merge scan, and joins the family;
tables of equal size are merged, so ``n`` batches are kept in about ``log2(n)`` tables.

A table does not hold every suffix.  Of the suffixes that start in a passage of ``LENGTH``
bytes, the one whose first ``GRAM`` bytes have the smallest hash is the passage's anchor, in
whatever document the passage stands.  Neighbouring passages share an anchor, and an entry
stands for them all: ``gram`` sorts it, ``whole`` is the hash of all their bytes.  Entries
with equal ``whole`` repeat each other entirely.  ``place`` is 64 times the first passage's
start plus the number of passages.  Where only ``gram`` is equal, which is at
the ends of a repeated passage, the single passages are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import SLICE
from tenderlake.llm.common import other_columns
from tenderlake.plans.context import stage

LENGTH, GRAM = 50, 24  # at most LENGTH - GRAM + 1 = 27 passages share an anchor
#: Rows of a scan that are looked at together.
ROWS = 1 << 19
LOWEST = -(1 << 63)
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolling(text: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Hashes of all runs of each of ``sizes`` bytes, put together from runs of powers of two."""
    runs, size = {1: _BYTES[text]}, 1
    while 2 * size <= max(sizes):
        runs[2 * size] = runs[size][:-size] * _power(size) + runs[size][size:]
        size *= 2
    found = []
    for total in sizes:
        n, at, out = len(text) - total + 1, 0, None
        for part in [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]:
            piece = runs[part][at : at + n]
            out = piece if out is None else out * _power(part) + piece
            at += part
        found.append(_mix(out))
    return found


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def anchored(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram, whole, start, n) of each run of ``n`` passages from ``start`` with one anchor."""
    passages, grams = _rolling(text, LENGTH, GRAM)
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64(63)
    least = _sliding_minimum((grams & ~np.uint64(63)) | place, LENGTH - GRAM + 1)
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.append(start[1:], len(least)) - 1
    whole = _mix(passages[start] * np.uint64(_FACTOR) + passages[last] + (last - start).astype(np.uint64))
    return least[start] & ~np.uint64(63), whole, start, last - start + 1


def _parts(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Bounded parts of a text that together hold each of its passages once."""
    for at in range(0, max(0, len(text or b"") - LENGTH + 1), SLICE):
        yield at, np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - at), at)


def _rows(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    joined = {k: np.concatenate(v) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for v in joined.values()], list(joined))


def suffix_table(docs: DataFrame) -> DataFrame:
    """Entries (gram, whole, doc_id, place) of ``docs`` (doc_id, text as bytes)."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list] = {k: [] for k in ("gram", "whole", "doc_id", "place")}
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                for at, part in _parts(text.as_py()):
                    gram, whole, start, n = anchored(part)
                    values = gram, whole, np.full(len(gram), doc_id), (start + at) * 64 + n
                    for column, value in zip(held.values(), values, strict=True):
                        column.append(value)
                    size += len(gram)
                    if size > ROWS:
                        yield _rows(held)
                        held, size = {k: [] for k in held}, 0
            if size:
                yield _rows(held)

    return docs.mapInArrow(entries, "gram bigint, whole bigint, doc_id bigint, place bigint")


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """True where any of the sorted ``keys`` differs from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _scan(batches: Iterator[pa.RecordBatch], after: int) -> Iterator[pa.RecordBatch]:
    """Merge scan over entries sorted by gram, whole and doc_id; ids above ``after`` are fresh.

    Gives fresh entries that an earlier document holds entirely (``open`` false), and entries
    whose passages must be compared one by one (``open`` true).  However many entries share a
    gram, only ``ROWS`` of them are held at a time."""
    names = ["gram", "whole", "doc_id", "place"]
    rows = [np.empty(0, np.int64)] * 4
    split_gram = first = None  # of a gram that was cut: its key and (whole, first doc_id) so far

    def take(end: int, cut: bool) -> pa.RecordBatch:
        nonlocal rows, split_gram, first
        gram, whole, doc, place = (x[:end] for x in rows)
        fresh = doc > after
        new_gram, new_whole = _firsts(gram), _firsts(gram, whole)
        holder = doc[np.flatnonzero(new_whole)][np.cumsum(new_whole) - 1]
        group = np.cumsum(new_gram) - 1
        goes_on = gram == split_gram if split_gram is not None else np.zeros(end, bool)
        if goes_on.any():
            holder = np.where(goes_on & (whole == first[0]), first[1], holder)
        repeated = doc > holder
        at = np.flatnonzero(new_gram)
        lowest, highest = np.minimum.reduceat(doc, at), np.maximum.reduceat(doc, at)
        several = ((np.bincount(group, new_whole) > 1) & (lowest < highest) & (highest > after))[group]
        if cut:
            several |= gram == gram[-1]
            split_gram, first = gram[-1], (whole[-1], holder[-1])
        several |= goes_on
        keep = np.where(repeated, fresh, several)
        rows = [x[end:] for x in rows]
        return pa.RecordBatch.from_pydict({"gram": gram[keep], "doc_id": doc[keep], "place": place[keep], "open": ~repeated[keep]})

    for batch in batches:
        rows = [np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(rows, names, strict=True)]
        if len(rows[0]) > ROWS:
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            yield take(last or len(rows[0]), not last)
    if len(rows[0]):
        yield take(len(rows[0]), False)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, passage, doc_id, start) for each passage of a document's open entries."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, doc_id = batch["text"][row].as_py(), batch["doc_id"][row].as_py()
            places = batch["places"][row].values.to_numpy()
            order = np.argsort(places)
            start, count = np.divmod(places[order], 64)
            starts = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            grams = np.repeat(batch["grams"][row].values.to_numpy()[order], count)
            for at, part in _parts(text):
                here = slice(*np.searchsorted(starts, [at, at + len(part) - LENGTH + 1]))
                if here.stop > here.start:
                    found = _rolling(part, LENGTH)[0][starts[here] - at]
                    yield _rows({"gram": [grams[here]], "passage": [found], "doc_id": [np.full(len(found), doc_id)], "start": [starts[here]]})


def _later(batches: Iterator[pa.RecordBatch], after: int) -> Iterator[pa.RecordBatch]:
    """Fresh passages that a smaller document holds too; rows come sorted by passage, gram, doc_id."""
    known = None
    for batch in batches:
        if not batch.num_rows:
            continue
        passage, gram, doc, start = (batch[c].to_numpy() for c in ("passage", "gram", "doc_id", "start"))
        new = _firsts(passage, gram)
        holder = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        if known:
            holder = np.where((passage == known[0]) & (gram == known[1]), known[2], holder)
        known = passage[-1], gram[-1], holder[-1]
        keep = (doc > holder) & (doc > after)
        yield pa.RecordBatch.from_pydict({"doc_id": doc[keep], "place": start[keep] * 64 + 1})


class SuffixIndex:
    """A growing family of suffix tables over documents (doc_id, text as bytes)."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []  # batches held, entries
        self.texts: DataFrame | None = None
        self.last: DataFrame | None = None

    def _file_last(self) -> None:
        """Give the last batch its table, then merge tables of equal size."""
        if self.last is not None:
            self.levels.append((1, stage(suffix_table(self.last), "suffixes")))
            self.last = None
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.union(b).repartition("gram").sortWithinPartitions("gram", "whole", "doc_id")
            self.levels.append((2 * size, stage(merged, "suffixes")))

    def add(self, docs: DataFrame, after: int = LOWEST) -> DataFrame:
        """Take in ``docs``, whose ids are above ``after``, while all ids before are not.  Returns
        (doc_id, place): passages that a document with a smaller id holds too."""
        self._file_last()
        entries = suffix_table(docs)
        for _, level in self.levels:
            entries = entries.union(level)
        self.last = docs
        self.texts = docs if self.texts is None else self.texts.union(docs)
        found = stage(
            entries.repartition("gram").sortWithinPartitions("gram", "whole", "doc_id")
            .mapInArrow(lambda rows: _scan(rows, after), "gram bigint, doc_id bigint, place bigint, open boolean"), "suffix-matches")
        by_doc = found.filter("open").groupBy("doc_id").agg(F.collect_list("gram").alias("grams"), F.collect_list("place").alias("places"))
        passages = self.texts.join(by_doc, "doc_id").select("doc_id", "text", "grams", "places").mapInArrow(
            _passages, "gram bigint, passage bigint, doc_id bigint, start bigint")
        single = passages.repartition("passage").sortWithinPartitions("passage", "gram", "doc_id").mapInArrow(
            lambda rows: _later(rows, after), "doc_id bigint, place bigint")
        return found.filter("not open").select("doc_id", "place").union(single)


def _spans(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs covered by the passages, as starts and ends."""
    order = np.argsort(starts, kind="stable")
    start, end = starts[order], np.maximum.accumulate((starts + counts)[order] + LENGTH - 1)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 1) -> DataFrame:
    """Take every byte out of ``text_col`` that lies in ``LENGTH`` bytes which a document with a
    smaller id holds too.  All documents are judged as they came in.

    Ids are whole numbers.  The documents go through a ``SuffixIndex`` in ``batches`` by id.  One
    batch is the cheapest way to load a table that is there as a whole; the index compares and
    merges its tables when documents arrive in several.
    Returns the columns of ``docs`` with the kept bytes in ``text_col``, now binary as a cut may
    split a character, and ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed), which
    replace input columns of those names.

    A null text is an empty one; texts of fewer than ``LENGTH`` bytes are kept.  A row without an
    id is kept whole and not compared.  Rows that share an id don't repeat each other, and each
    loses the places found in any of them.  An empty table gives an empty one."""
    own = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    cuts = own.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)] or [1.0], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts if batches > 1 else [])), None]
    index, found = SuffixIndex(), []
    for low, high in zip(bounds, bounds[1:], strict=False):
        batch = own if low is None else own.filter(F.col("doc_id") > low)
        batch = batch if high is None else batch.filter(F.col("doc_id") <= high)
        found.append(stage(index.add(batch, LOWEST if low is None else low), "repeated-passages"))
    repeated = found[0]
    for more in found[1:]:
        repeated = repeated.union(more)
    places = repeated.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    outputs = ["n_bytes", "n_removed", "n_spans"]
    rest = docs.select(F.col(id_col).alias("own_id"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                       other_columns(docs, id_col, text_col, *outputs).alias("rest"))

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, place in zip(texts, places, strict=True):
            text = text or b""
            if place is None:
                rows.append((text, len(text), 0, 0))
                continue
            begin, end = (np.minimum(x, len(text)) for x in _spans(*np.divmod(np.asarray(place), 64)))
            edges = zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True)
            kept = b"".join(text[a:b] for a, b in edges)
            rows.append((kept, len(text), len(text) - len(kept), len(begin)))
        return pd.DataFrame(rows, columns=["kept", *outputs])

    done = rest.join(places, "doc_id", "left").select("own_id", "rest", cut("text", "places").alias("cut"))
    values = {id_col: F.col("own_id"), text_col: F.col("cut.kept")} | {c: F.col("cut")[c] for c in outputs}
    names = [c for c in docs.columns if c not in outputs] + outputs
    return done.select(*[values.get(c, F.col("rest")[c]).alias(c) for c in names])
