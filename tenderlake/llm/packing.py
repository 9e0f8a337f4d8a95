"""Packs tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tenderlake.llm.batches import groups, id_and_bytes, slices

#: Words longer than this, and new words once the known ones take so much memory, are tokenised anew each time.
CACHED_CHARS, CACHED_BYTES = 64, 48 << 20
#: What a known word takes besides its letters and ids.
WORD_BYTES = 130
Piece = tuple[int, int, bytes]  # document, start, ids as little-endian unsigned 32-bit numbers


class WordTokenizer:
    """Token ids of texts for tokenizers that never join tokens across white space.

    Each different word is tokenised once and remembered, which is several times faster
    than tokenising running text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.room = CACHED_BYTES

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        new = list(words)
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        return {w: np.array(x.ids, "<u4").tobytes() for w, x in zip(new, found, strict=True)}

    def encode(self, text: bytes | None) -> bytes:
        out = []
        for part in slices(text):
            words = part.split()
            missing = set(words).difference(self.known)
            if missing:
                learnt = self._learn(missing)
                out += [learnt[w] if w in learnt else self.known[w] for w in words]
                if self.room > 0:
                    short = {w: ids for w, ids in learnt.items() if len(w) <= CACHED_CHARS}
                    self.known.update(short)
                    self.room -= sum(WORD_BYTES + len(w) + len(ids) for w, ids in short.items())
            else:
                out += map(self.known.__getitem__, words)
        return b"".join(out)


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that words learnt for one partition serve the next."""
    return WordTokenizer(definition)


class SumOfSquares:
    """Online packing that keeps the numbers of partly filled windows per fill level even.

    ``levels[h]`` counts the open windows filled to ``h``.  An item goes to the level, or to
    a new window, for which the sum of the squared counts grows least; ties go to the fullest
    window.  Closed windows are given to ``close`` as lists of pieces."""

    def __init__(self, size: int, close):
        self.size, self.close = size, close
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def _place(self, level: int, piece: Piece) -> None:
        window = [piece]
        if level:
            window = self.open[level].pop()
            window.append(piece)
            self.levels[level] -= 1
        level += len(piece[2]) // 4
        if level == self.size:
            self.close(window)
        else:
            self.open.setdefault(level, []).append(window)
            self.levels[level] += 1

    def add(self, doc: int, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        while n - start >= self.size:
            self.close([(doc, start, ids[4 * start : 4 * (start + self.size)])])
            start += self.size
        if left := n - start:
            before = self.levels[: self.size + 1 - left]
            growth = 2 * (self.levels[left:] - before) + 2  # one window less at a level, one more at the next
            growth[-1] = 1 - 2 * before[-1]  # a full window is closed, not counted
            growth[before == 0] = np.iinfo(np.int64).max
            growth[0] = 2 * self.levels[left] + 1
            best = len(growth) - 1 - int(np.argmin(growth[::-1]))
            self._place(best, (doc, start, ids[4 * start :]))

    def finish(self) -> None:
        """Close what is open: its pieces follow each other in full windows, and the rest in
        windows whose lengths are powers of two."""
        rest = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left = sum(len(p[2]) // 4 for p in rest)
        window: list[Piece] = []
        room = size = self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)
        for doc, start, ids in rest:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((doc, start, part))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self.close(window)
                    left -= size
                    window = []
                    room = size = self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)
        self.open = {}
        self.levels[:] = 0


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    size: int = 4096, end_id: int = 2, run_docs: int = 5000,
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``size`` tokens.

    Each document is its token ids followed by ``end_id``.  Whole multiples of ``size`` are cut
    off first; the rest is placed by the sum-of-squares rule among the windows of its run of
    ``run_docs`` documents of a partition, which bounds how many windows are open.  What is
    still open at the end of a run is laid out anew without gaps, at last in sequences whose
    lengths are powers of two, so no sequence needs padding.  ``size`` has to be a power of two.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A null text is an empty one: the end token alone.  Repeated
    rows are packed each for itself.  An empty table gives no pieces.

    Nothing is shuffled; a lost partition is packed again as before, as its rows are read in
    the same order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc_id", id_type)] + [
        T.StructField(c, T.BinaryType() if c == "ids" else T.LongType())
        for c in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition.value)
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        docs_of: dict[int, tuple] = {}  # id, tokens and pieces still to come, by running number
        held = 0

        def close(window: list[Piece]) -> None:
            nonlocal next_id, held
            offset = 0
            for doc, start, ids in window:
                doc_id, tokens, left = docs_of.pop(doc)
                n = len(ids) // 4
                if left > n:
                    docs_of[doc] = (doc_id, tokens, left - n)
                rows.append((doc_id, start, n, ids, tokens, next_id, offset))
                offset += n
                held += len(ids)
            next_id += 1

        def out() -> pa.RecordBatch:
            nonlocal held
            columns = list(zip(*rows, strict=True))
            rows.clear()
            held = 0
            types = [ids_type, *[pa.binary() if f.name == "ids" else pa.int64() for f in schema.fields[1:]]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        packer, number, ids_type = SumOfSquares(size, close), 0, pa.int64()
        for batch in batches:
            ids_type = batch.schema.field("doc_id").type
            for doc_ids, texts in groups(batch):
                for doc_id, text in zip(doc_ids, texts, strict=True):
                    ids = tokenizer.encode(text) + end_id.to_bytes(4, "little")
                    docs_of[number] = (doc_id, len(ids) // 4, len(ids) // 4)
                    packer.add(number, ids)
                    number += 1
                    if number % run_docs == 0:
                        packer.finish()
                    if held > 8 << 20:
                        yield out()
        packer.finish()
        if rows:
            yield out()

    return id_and_bytes(docs, id_col, text_col).mapInArrow(pack, schema)
