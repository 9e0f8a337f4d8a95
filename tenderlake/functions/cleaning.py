"""Schema-driven value cleaning for the inferred ("wide") table.

A record's field arrives as a variant ``v`` (its parsed value) and ``text`` (its
compact JSON text as written, object keys in written order; for strings the bare
string).  Every function returns a Column and stays inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.functions.jsonvalues import INTEGER_KINDS, is_numeric_kind, number_from_text, strip_ws

# Strings that mean "no value" once stripped and lower-cased.
NULL_TOKENS = ("", "null", "n/a", "nan", "none")

# Spellings of true and false, after stripping and lower-casing.
TRUE_WORDS = ("1", "true", "yes", "y", "t")
FALSE_WORDS = ("0", "false", "no", "n", "f")

# Longest text kept in a text-typed column, in characters.
MAX_TEXT_CHARS = 1000


def voted_type(kind: Column) -> Column:
    """The JSON type that a value other than null votes for, by the name of its variant type:
    BOOLEAN, INT, DOUBLE, VARCHAR or JSON."""
    return (
        F.when(kind == "STRING", F.lit("VARCHAR"))
        .when(kind == "BOOLEAN", F.lit("BOOLEAN"))
        .when(kind.isin(*INTEGER_KINDS), F.lit("INT"))
        .when(is_numeric_kind(kind), F.lit("DOUBLE"))
        .otherwise(F.lit("JSON"))
    )


def as_string(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def is_null_token(s: Column) -> Column:
    return F.lower(strip_ws(s)).isin(*NULL_TOKENS)


def clean_null_token(s: Column) -> Column:
    """NULL for an empty or null-like string, the string unchanged otherwise."""
    return F.when(~is_null_token(s), s)


def present(v: Column) -> Column:
    """The field holds a value after null-token cleaning: present, not JSON null, and
    not a null-like string."""
    return v.isNotNull() & ~F.is_variant_null(v) & ~(is_string(v) & is_null_token(as_string(v)))


def to_double(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(is_numeric_kind(t), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(t == "STRING", number_from_text(as_string(v)))
        .otherwise(F.lit(None).cast("double"))
    )


def to_int(v: Column) -> Column:
    """Through double, truncated toward zero; NULL when not a number or out of range."""
    number = to_double(v)
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("bigint"))


def to_boolean(v: Column) -> Column:
    t = F.schema_of_variant(v)
    word = F.lower(strip_ws(F.when(t == "STRING", as_string(v)).when(t.isin(*INTEGER_KINDS), as_string(v))))
    return (
        F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def to_text(v: Column, text: Column) -> Column:
    """A string as is, any other value as its written JSON text; cut to 1000 characters."""
    full = F.when(is_string(v), as_string(v)).otherwise(text)
    return F.substring(full, 1, MAX_TEXT_CHARS)


def original_text(v: Column, text: Column) -> Column:
    """The value as it stood in the line: a string unquoted, others as JSON text."""
    return F.when(is_string(v), as_string(v)).otherwise(text)


def coerce(v: Column, text: Column, type_name: str) -> Column:
    """The cleaned, typed value for a column of majority type ``type_name``."""
    if type_name == "DOUBLE":
        return to_double(v)
    if type_name == "INT":
        return to_int(v)
    if type_name == "BOOLEAN":
        return to_boolean(v)
    if type_name == "JSON":
        return F.lit(None).cast("string")
    return to_text(v, text)


def coerce_when_present(v: Column, text: Column, type_name: str) -> Column:
    return F.when(present(v), coerce(v, text, type_name))


def rejected(v: Column, type_name: str) -> Column:
    """True when a present numeric-typed value fails its conversion."""
    if type_name == "DOUBLE":
        return present(v) & to_double(v).isNull()
    if type_name == "INT":
        return present(v) & to_int(v).isNull()
    return F.lit(False)


def printed(c: Column) -> Column:
    """A typed value as text: booleans as true/false, numbers in their shortest form."""
    return c.cast("string")
