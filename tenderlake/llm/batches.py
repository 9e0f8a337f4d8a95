"""What the numpy operators share: texts as bytes, in Arrow batches of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that are looked at together.
SLICE = 1 << 20
_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """(doc_id, text as UTF-8 bytes, more); null texts stay null."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *more)


def slices(text: bytes | None, size: int = SLICE) -> Iterator[bytes]:
    """``text`` in slices of about ``size`` bytes that end before white space, so no word is cut."""
    text = text or b""
    start = 0
    while len(text) - start > size:
        gap = _SPACE.search(text, start + size)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def groups(batch: pa.RecordBatch, max_bytes: int = 16 << 20) -> Iterator[tuple[list, list[bytes | None]]]:
    """(doc_ids, texts) in runs of rows of about ``max_bytes``; a longer text stands alone."""
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
        text = text.as_py()
        if texts and held + len(text or b"") > max_bytes:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(doc_id.as_py())
        texts.append(text)
        held += len(text or b"")
    if texts:
        yield ids, texts
