"""Document fingerprints from closed syncmers over characters.

A run of twelve characters is an anchor if, of the eight runs of five in it, the first or
last has the smallest hash.  That depends on the run alone, not on what stands around it, so
a passage keeps its anchors wherever it is copied to, in scripts without spaces too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.llm.common import let

K, S = 12, 5
#: Characters that are taken apart at a time.
PART = 1 << 16


def _anchors(text: Column, start: Column) -> Column:
    """(pos, anchor) of a text of at least ``K`` characters that begins at ``start``."""
    runs = lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - S), lambda i: F.xxhash64(*[c[i + j] for j in range(S)]))
    last = K - S
    found = lambda h: F.transform(
        F.filter(
            F.sequence(F.lit(0), F.size(h) - 1 - last),
            lambda i: F.least(h[i], h[i + last]) <= F.least(*[h[i + j] for j in range(1, last)]),
        ),
        lambda i: F.struct((start + i).alias("pos"), F.hash(h[i], h[i + S], h[i + last]).alias("anchor")),
    )
    return let(let(F.split(text, ""), runs), found)


def anchors(text: Column) -> Column:
    """(pos, anchor) for each closed syncmer of ``text``, in order; positions count characters.

    Null and empty texts, and texts of fewer than ``K`` characters, have none."""
    size = F.length(F.coalesce(text, F.lit("")))
    starts = F.when(size >= K, F.sequence(F.lit(0), size - K, F.lit(PART))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, lambda s: _anchors(F.substring(text, s + 1, F.lit(PART + K - 1)), s)))


def sketch(text: Column, size: int = 64) -> Column:
    """The ``size`` smallest different anchors, sorted.

    A text without anchors is sketched by one hash of the whole, so equal texts always have
    equal sketches; null counts as the empty text."""
    smallest = F.slice(F.sort_array(F.array_distinct(anchors(text)["anchor"])), 1, size)
    return let(smallest, lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(F.coalesce(text, F.lit(""))))))


def likeness(a: Column, b: Column, size: int = 64) -> Column:
    """Estimated share of anchors that two sketches' texts have in common, 0 to 1: how many
    of the smallest anchors of both texts together are in either sketch."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    return let(union, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u))


def as_text(sketched: Column) -> Column:
    """A sketch as eight hex digits per anchor."""
    digits = lambda v: F.lpad(F.hex(v.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.lower(F.array_join(F.transform(sketched, digits), ""))
