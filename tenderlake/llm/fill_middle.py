"""Turns texts into fill-in-the-middle examples, with regular expressions only.

A text is cut into units: a word with the white space before it, or white space at the end.
Two of the places between units, drawn from the document's id, bound the middle.  One match
of a pattern made for the row captures all three parts: the units before the first place and
between the two are counted by possessive quantifiers, so the matcher runs through a text of
any length once and never goes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"

#: The query over ``documents`` in DuckDB's dialect, cutting and joining lists of units.
FILL_MIDDLE_SQL = r"""
WITH cut AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256('42:' || coalesce(doc_id::VARCHAR, '')) AS drawn,
         regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
  FROM documents
), placed AS (
  SELECT *, len(units) AS n,
         ('0x' || drawn[1:8])::BIGINT % (len(units) + 1) AS one, ('0x' || drawn[9:16])::BIGINT % (len(units) + 1) AS two,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR ('0x' || drawn[17:24])::BIGINT % 100 >= 50 THEN 'plain'
              WHEN ('0x' || drawn[25:32])::BIGINT % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
  FROM cut
), parts AS (
  SELECT *, array_to_string(units[1:least(one, two)], '') AS prefix,
         array_to_string(units[least(one, two) + 1:greatest(one, two)], '') AS middle,
         array_to_string(units[greatest(one, two) + 1:], '') AS suffix
  FROM placed
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Numbers from 0 to 2**32 - 1 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def _parts(output: Column) -> Column:
    """['', first, second, middle] of a transformed text."""
    return F.split(output, "<[PSM]>")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    return F.transform(F.array(_parts(output)), lambda p: F.when(form == "psm", F.concat(p[1], p[3], p[2])).when(
        form == "spm", F.concat(p[2], p[3], p[1])).otherwise(output))[0]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """``percent`` of the texts as prefix, suffix and middle, each behind its mark.

    Columns: ``doc_id``, ``n`` (units of the text), ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars``.  In the form ``psm`` the prefix comes first, in ``spm`` (``spm_percent`` of
    the transformed texts) the suffix; ``plain`` texts stay as they are and have no lengths.
    Empty texts and those that hold a mark already are always plain, and a null text is an
    empty one.  Rows that share an id share its draws; a row without one draws as if its id were
    an empty text.  Other columns are not returned.
    """
    first, second, chosen, order = draws(F.col("doc_id"), seed)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("*", F.regexp_count("text", F.lit(UNIT)).cast("bigint").alias("n"))
    plain = (F.col("text") == "") | (chosen % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(mark))
    rows = rows.select(
        "*", (first % (F.col("n") + 1)).alias("one"), (second % (F.col("n") + 1)).alias("two"),
        F.when(plain, "plain").when(order % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    start, end = F.least("one", "two"), F.greatest("one", "two")
    pattern = F.format_string(r"(?s)\A(%1$s{%2$d}+)(%1$s{%3$d}+)(.*+)", F.lit(UNIT), start, end - start)
    # the replacement names the captured parts: 1 prefix, 2 middle, 3 suffix
    laid_out = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, laid_out))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    sizes = F.when(F.col("form") != "plain", F.transform(_parts(F.col("output")), lambda p: F.length(p).cast("bigint")))
    return rows.select("*", sizes.alias("sizes")).select(
        "doc_id", "n", "form", "output", F.when(F.col("form") == "psm", F.col("sizes")[1]).otherwise(F.col("sizes")[2]).alias("prefix_chars"),
        F.col("sizes")[3].alias("middle_chars"))
