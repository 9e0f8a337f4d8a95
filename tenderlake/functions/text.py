"""String helpers for search patterns, file paths and SQL literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(c: Column) -> Column:
    """Lower-case ASCII A-Z only; accented and other letters are left alone."""
    return F.translate(c, UPPER_ASCII, LOWER_ASCII)


def contains_pattern(term: Column) -> Column:
    """``'%' + term + '%'`` for LIKE, where '%' and '_' in the term stay wildcards and a
    backslash is an ordinary character (doubled, since LIKE escapes with it)."""
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def kind_of_file(path: Column) -> Column:
    """Record kind: the base name up to its first '_' (the whole base name if none)."""
    return F.substring_index(base_name(path), "_", 1)


def sql_text_literal(c: Column) -> Column:
    """Single-quoted SQL text with quotes and backslashes doubled; NULL renders as NULL."""
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def sql_number_literal(c: Column) -> Column:
    """A double as a bare SQL number that reads back to the same value; NULL as NULL."""
    as_text = c.cast("string")
    return (
        F.when(c.isNull(), F.lit("NULL"))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit("NULL"))
        .otherwise(as_text)
    )
