"""Fixed-schema ("star") tables: one tender master plus four child tables.

The schema is a declarative preset: each table names the record kind that feeds it
and its fields, each either *text* (missing -> '', JSON null -> NULL, non-strings as
their compact JSON text) or *amount* (missing -> 0.0, null -> NULL, numbers, booleans
and decimal text -> double, anything else -> NULL).

All projections run on the typed record frame built by :func:`typed_records`: one
column per field of every table, computed once from the parsed record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import jsonvalues as J
from tenderlake.functions.text import base_name
from tenderlake.operators import records as R
from tenderlake.operators.numbering import number_rows

TEXT = "text"
AMOUNT = "amount"


@dataclass(frozen=True)
class TableSpec:
    name: str
    kind: str | None
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [f for f, _ in self.fields]


MASTER = TableSpec(
    "master",
    None,
    (
        ("oggetto", TEXT),
        ("importo", AMOUNT),
        ("data_pubblicazione", TEXT),
        ("data_scadenza", TEXT),
        ("stato", TEXT),
    ),
)
NOTICES = TableSpec(
    "notices", "bandi", (("tipo_bando", TEXT), ("modalita_realizzazione", TEXT), ("tipo_scelta_contraente", TEXT))
)
AWARDS = TableSpec("awards", "aggiudicazioni", (("importo_aggiudicazione", AMOUNT), ("data_aggiudicazione", TEXT)))
BIDDERS = TableSpec(
    "bidders", "partecipanti", (("codice_fiscale", TEXT), ("ragione_sociale", TEXT), ("importo_offerto", AMOUNT))
)
AMENDMENTS = TableSpec("amendments", "varianti", (("importo_variante", AMOUNT), ("data_variante", TEXT)))

CHILDREN = (NOTICES, AWARDS, BIDDERS, AMENDMENTS)
MASTER_COLUMNS = ["cig", *MASTER.columns]


def field_value(x: Column, raw_json: Column, name: str, rule: str) -> Column:
    return J.as_text(x, raw_json, name) if rule == TEXT else J.as_amount(x)


def typed_lines(classified: DataFrame, tables: Sequence[TableSpec] = (MASTER, *CHILDREN)) -> DataFrame:
    """Non-blank lines with status, lineage, routing, keys and every table field.

    Columns: line_id, file_path, line_no, arrival_ts, status, raw_json, source_file,
    kind, target, cig (usable key or NULL), archive_cig, one column per field, and
    ``has_<field>`` flags for the master fields (true when the record carries the field
    at all, explicit null included; used by merge mode).  Field values
    are meaningful only on ``status = 'record'`` rows.
    """
    rules = {name: rule for spec in tables for name, rule in spec.fields}
    lines = R.route(R.not_blank(classified))
    # Each field is looked up once, in a step of its own; its rule then refers to it several times.
    found = lines.select("*", *[J.field(F.col("v"), name).alias("_" + name) for name in {"cig": None} | rules])
    raw = F.col("raw_json")
    cols = [
        "line_id",
        "file_path",
        "line_no",
        "arrival_ts",
        "status",
        "raw_json",
        base_name(F.col("file_path")).alias("source_file"),
        "kind",
        "target",
        J.tender_key(F.col("_cig"), raw, "cig").alias("cig"),
        J.archive_key(F.col("_cig"), raw, "cig").alias("archive_cig"),
    ]
    cols += [field_value(F.col("_" + name), raw, name, rule).alias(name) for name, rule in rules.items()]
    cols += [F.col("_" + name).isNotNull().alias("has_" + name) for name in MASTER.columns]
    return found.select(*cols)


def typed_records(classified: DataFrame, tables: Sequence[TableSpec] = (MASTER, *CHILDREN)) -> DataFrame:
    """Records only (valid JSON objects) of :func:`typed_lines`."""
    return records_of(typed_lines(classified, tables))


def records_of(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("status") == "record")


def project_master(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("cig").isNotNull()).select("line_id", *MASTER_COLUMNS)


def feeds(spec: TableSpec) -> Column:
    """Whether a record gives a row of a child table."""
    return F.col("cig").isNotNull() & (F.col("target") == spec.kind)


def child_source(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Keyed records routed to one child table, with their canonical order columns."""
    return typed.filter(feeds(spec)).select(
        "line_id", *R.ORDER, "cig", *spec.columns
    )


def child_rows(typed: DataFrame, spec: TableSpec, start: Column | int = 0) -> DataFrame:
    """Child rows with ``id`` = start + 1, 2, ... in canonical order, keeping line_id."""
    numbered = number_rows(child_source(typed, spec), R.ORDER, name="id", start=start)
    return numbered.select("id", "cig", *spec.columns, "line_id")


def archive_rows(typed: DataFrame, start: Column | int = 0) -> DataFrame:
    """Every record, keyless included, as its stripped text with its own key value."""
    numbered = number_rows(typed.select("line_id", *R.ORDER, "archive_cig", "raw_json", "source_file"), R.ORDER, name="id", start=start)
    return numbered.select("id", F.col("archive_cig").alias("cig"), "raw_json", "source_file", "line_id")


def order_struct() -> Column:
    return F.struct(*[F.col(c) for c in R.ORDER])


def master_candidates(typed: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Keyed records as master rows carrying their canonical order (``ord``)."""
    keyed = typed.filter(F.col("cig").isNotNull())
    if kinds is not None:
        keyed = keyed.filter(F.col("target").isin(*kinds))
    return keyed.select(*MASTER_COLUMNS, F.col("line_id").alias("last_line_id"), order_struct().alias("ord"))


def merge_last_wins(rows: DataFrame) -> DataFrame:
    """One row per cig from the row with the largest ``ord`` (whole row replaced).

    ``max_by`` is a partial aggregate, so a key holding a large share of all rows is
    combined map-side before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in MASTER.columns], F.col("last_line_id"), F.col("ord"))
    merged = rows.groupBy("cig").agg(F.max_by(payload, F.col("ord")).alias("_m"))
    return merged.select("cig", *[F.col("_m." + c).alias(c) for c in MASTER.columns], "_m.last_line_id", "_m.ord")


def upsert_last_wins(stored: DataFrame | None, typed: DataFrame) -> DataFrame:
    """Merge new keyed records into a stored master (with ``ord``); None means empty."""
    new = master_candidates(typed)
    rows = new if stored is None else stored.select(*new.columns).unionByName(new)
    return merge_last_wins(rows)


def upsert_merge_mode(typed: DataFrame) -> DataFrame:
    """Per field, the value of the last record that carries the field (null included);
    the missing default when no record has it."""
    keyed = typed.filter(F.col("cig").isNotNull()).withColumn("ord", order_struct())
    aggs = []
    for name, rule in MASTER.fields:
        has = F.col("has_" + name)
        aggs.append(F.max_by(F.col(name), F.when(has, F.col("ord"))).alias(name))
        aggs.append(F.max(has).alias("_any_" + name))
    merged = keyed.groupBy("cig").agg(*aggs)
    out = ["cig"]
    for name, rule in MASTER.fields:
        default = F.lit("") if rule == TEXT else F.lit(0.0)
        out.append(F.when(F.col("_any_" + name), F.col(name)).otherwise(default).alias(name))
    return merged.select(*out)


def child_counts(master: DataFrame, bidders: DataFrame, amendments: DataFrame) -> DataFrame:
    """Bidder and amendment rows per master cig, 0 when none (aggregated before the join)."""
    b = bidders.groupBy("cig").agg(F.count(F.lit(1)).alias("bidders"))
    a = amendments.groupBy("cig").agg(F.count(F.lit(1)).alias("amendments"))
    return (
        master.select("cig")
        .join(b, "cig", "left")
        .join(a, "cig", "left")
        .select("cig", F.coalesce("bidders", F.lit(0)).alias("bidders"), F.coalesce("amendments", F.lit(0)).alias("amendments"))
    )


def orphan_rows(master: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose cig has no master row: distinct keys meet the master, and only the
    rows of orphan keys are fetched."""
    parts = []
    for name, df in children.items():
        orphans = df.select("cig").distinct().join(master, "cig", "left_anti")
        parts.append(df.select(F.lit(name).alias("table_name"), "id", "cig").join(orphans, "cig", "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "id", "cig")
