"""Column expressions for strict JSON Lines records and typed access to their fields.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation.  A record is held as a ``VARIANT`` (``v``) next to its stripped text
(``raw_json``); the text is needed only where a value must be printed with object
keys in written order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def in_array(stripped: Column) -> Column:
    """A stripped line parsed inside ``[...]``."""
    return F.try_parse_json(F.concat(F.lit("["), stripped, F.lit("]")))


def is_one_value(stripped: Column, parsed: Column) -> Column:
    """Whether a line is one JSON value without text after it, given its :func:`in_array` parse.

    After an object, such text is either a further element or follows a ``]`` of its own.  Only a
    line that has ``}`` before ``]`` anywhere, or isn't an object, has to be parsed a second time."""
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), stripped, F.lit("}"))).isNotNull()
    plain_object = stripped.startswith("{") & ~stripped.rlike(r"\}\s*\]")
    return parsed.isNotNull() & F.when(plain_object, F.variant_get(parsed, "$[1]", "variant").isNull()).otherwise(in_object)


def line_status(stripped: Column, parsed: Column | None = None, valid: Column | None = None) -> tuple[Column, Column]:
    """Classify a stripped line as ``blank``, ``record``, ``not_object`` or ``invalid_json``.

    ``try_parse_json`` already rejects duplicate keys, bare NaN/Infinity, single quotes,
    raw control characters and a byte-order mark, but it ignores text after the first
    value.  Parsing the line inside ``[...]`` and inside ``{"k": ...}`` closes that gap:
    trailing text can only survive one of the two wrappers.  Returns ``(status, value)``
    where ``value`` is the parsed variant (NULL unless the line is valid JSON).

    Select :func:`in_array` and :func:`is_one_value` as columns first and pass them in, so that
    each line is parsed once.
    """
    parsed = in_array(stripped) if parsed is None else parsed
    valid = is_one_value(stripped, parsed) if valid is None else valid
    status = (
        F.when(stripped == "", F.lit("blank"))
        .when(valid & stripped.startswith("{"), F.lit("record"))
        .when(valid, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )
    value = F.when(valid, F.variant_get(parsed, "$[0]", "variant"))
    return status, value


def path_of(name: str) -> str:
    """Variant path of a top-level field, quoting any name."""
    if "'" not in name:
        return "$['" + name + "']"
    return '$["' + name.replace('"', '\\"') + '"]'


def field(v: Column, name: str) -> Column:
    """Top-level field as a variant: SQL NULL when missing, a variant null when JSON null."""
    return F.variant_get(v, path_of(name), "variant")


def kind_of(x: Column) -> Column:
    """Type name of a variant value as printed by ``schema_of_variant``."""
    return F.schema_of_variant(x)


def is_numeric_kind(t: Column) -> Column:
    return t.isin(*INTEGER_KINDS, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def written_text(raw_json: Column, name: str) -> Column:
    """Compact JSON text of a top-level non-string value, object keys in written order."""
    return F.element_at(F.from_json(raw_json, "map<string,string>"), F.lit(name))


def as_text(x: Column, raw_json: Column, name: str, missing: Column | None = None) -> Column:
    """Text-field rule: missing -> ``missing`` (default ''), null -> NULL, string kept,
    any other value -> its compact JSON text."""
    t = kind_of(x)
    return (
        F.when(x.isNull(), missing if missing is not None else F.lit(""))
        .when(F.is_variant_null(x), F.lit(None).cast("string"))
        .when(t == "STRING", F.variant_get(x, "$", "string"))
        .otherwise(written_text(raw_json, name))
    )


def number_from_text(s: Column) -> Column:
    """A string whose stripped text is a decimal number -> that double, else NULL."""
    st = strip_ws(s)
    return F.when(st.rlike(DECIMAL_TEXT), st.try_cast("double"))


def as_amount(x: Column, missing: Column | None = None) -> Column:
    """Amount rule: missing -> ``missing`` (default 0.0), null -> NULL, number -> double,
    booleans -> 1.0/0.0, decimal text -> double, anything else -> NULL."""
    t = kind_of(x)
    return (
        F.when(x.isNull(), missing if missing is not None else F.lit(0.0))
        .when(F.is_variant_null(x), F.lit(None).cast("double"))
        .when(is_numeric_kind(t), F.try_variant_get(x, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.variant_get(x, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(t == "STRING", number_from_text(F.variant_get(x, "$", "string")))
        .otherwise(F.lit(None).cast("double"))
    )


def tender_key(x: Column, raw_json: Column, name: str = "cig") -> Column:
    """Usable tender key or NULL: a non-empty string as is, a nonzero number as its JSON
    text, ``true`` as '1'.  Missing, null, '', 0, false, arrays and objects give NULL."""
    t = kind_of(x)
    return (
        F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
        .when((t == "STRING"), F.nullif(F.variant_get(x, "$", "string"), F.lit("")))
        .when(is_numeric_kind(t) & (F.try_variant_get(x, "$", "double") != 0), written_text(raw_json, name))
        .when((t == "BOOLEAN") & F.variant_get(x, "$", "boolean"), F.lit("1"))
        .otherwise(F.lit(None).cast("string"))
    )


def archive_key(x: Column, raw_json: Column, name: str = "cig") -> Column:
    """The record's own key value for the archive: strings as is ('' included), numbers
    as JSON text, booleans as '1'/'0'; NULL when missing, null, an array or an object."""
    t = kind_of(x)
    return (
        F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
        .when(t == "STRING", F.variant_get(x, "$", "string"))
        .when(is_numeric_kind(t), written_text(raw_json, name))
        .when(t == "BOOLEAN", F.when(F.variant_get(x, "$", "boolean"), F.lit("1")).otherwise(F.lit("0")))
        .otherwise(F.lit(None).cast("string"))
    )


def value_json(x: Column) -> Column:
    """Compact JSON text of a variant value ('null' for JSON null)."""
    return F.to_json(x)
