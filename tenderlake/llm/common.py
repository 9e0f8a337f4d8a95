"""Column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is.

    Texts without multi-byte characters take the faster built-in ``lower``."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array that a lambda reads by index would otherwise be computed again for
    every element when the optimizer merges projections."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def other_columns(df: DataFrame, *named: str) -> Column:
    """The columns of ``df`` besides ``named``, packed in one struct so that their names
    can't clash with an operator's own columns."""
    rest = [c for c in df.columns if c not in named]
    return F.struct(*[df[f"`{c}`"] for c in rest]) if rest else F.struct(F.lit(None).cast("string").alias("none"))


def same_id(left: DataFrame, right: DataFrame, *more: str) -> Column:
    """Join condition on ``doc_id`` (null equals null) and the columns ``more``."""
    on = left["doc_id"].eqNullSafe(right["doc_id"])
    for c in more:
        on &= left[c] == right[c]
    return on
