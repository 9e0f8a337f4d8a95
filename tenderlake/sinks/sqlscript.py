"""SQL insert scripts: value tuples, bounded multi-row statements and script files.

A script is a preamble of table definitions followed by ``INSERT`` statements.  Each
statement carries at most ``rows_per_statement`` rows of one table from one source
file; within a file the tables come in a fixed order (master first) and rows keep
their line order.  Statements are built by a grouped aggregate whose groups are
bounded by ``rows_per_statement``, then written as text files numbered in script
order by a range partitioning on the statement order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import sql_number_literal, sql_text_literal

# Table definitions of the script, in the order they are created (MySQL dialect).  Keys are
# compared byte by byte without padding, as keys that differ in case or spaces are different.
PREAMBLE = [
    "SET NAMES utf8mb4;",
    # A child may come before its master row, which stands where its last record does.
    "SET FOREIGN_KEY_CHECKS = 0;",
    "CREATE TABLE IF NOT EXISTS cig (cig VARCHAR(64) COLLATE utf8mb4_0900_bin PRIMARY KEY, oggetto TEXT, importo DOUBLE, "
    "data_pubblicazione TEXT, data_scadenza TEXT, stato TEXT, created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP);",
    "CREATE TABLE IF NOT EXISTS bandi (id INT AUTO_INCREMENT PRIMARY KEY, cig VARCHAR(64) COLLATE utf8mb4_0900_bin, tipo_bando TEXT, "
    "modalita_realizzazione TEXT, tipo_scelta_contraente TEXT, FOREIGN KEY (cig) REFERENCES cig(cig));",
    "CREATE TABLE IF NOT EXISTS aggiudicazioni (id INT AUTO_INCREMENT PRIMARY KEY, cig VARCHAR(64) COLLATE utf8mb4_0900_bin, "
    "importo_aggiudicazione DOUBLE, data_aggiudicazione TEXT, FOREIGN KEY (cig) REFERENCES cig(cig));",
    "CREATE TABLE IF NOT EXISTS partecipanti (id INT AUTO_INCREMENT PRIMARY KEY, cig VARCHAR(64) COLLATE utf8mb4_0900_bin, codice_fiscale TEXT, "
    "ragione_sociale TEXT, importo_offerto DOUBLE, FOREIGN KEY (cig) REFERENCES cig(cig));",
    "CREATE TABLE IF NOT EXISTS varianti (id INT AUTO_INCREMENT PRIMARY KEY, cig VARCHAR(64) COLLATE utf8mb4_0900_bin, importo_variante DOUBLE, "
    "data_variante TEXT, FOREIGN KEY (cig) REFERENCES cig(cig));",
    "CREATE TABLE IF NOT EXISTS raw_import (id INT AUTO_INCREMENT PRIMARY KEY, cig VARCHAR(64) COLLATE utf8mb4_0900_bin, raw_json LONGTEXT, "
    "source_file TEXT);",
]

# Script tables in statement order within a file, with their inserted columns.
SCRIPT_TABLES = [
    ("cig", ["cig", "oggetto", "importo", "data_pubblicazione", "data_scadenza", "stato", "created_at"]),
    ("bandi", ["id", "cig", "tipo_bando", "modalita_realizzazione", "tipo_scelta_contraente"]),
    ("aggiudicazioni", ["id", "cig", "importo_aggiudicazione", "data_aggiudicazione"]),
    ("partecipanti", ["id", "cig", "codice_fiscale", "ragione_sociale", "importo_offerto"]),
    ("varianti", ["id", "cig", "importo_variante", "data_variante"]),
    ("raw_import", ["id", "cig", "raw_json", "source_file"]),
]
TABLE_ORDER = {name: i for i, (name, _) in enumerate(SCRIPT_TABLES)}


def sql_tuple(values: Sequence[tuple[Column, str]], tail: Sequence[str] = ()) -> Column:
    """``(v1, v2, ...)`` from (column, 'text' | 'number' | 'raw') pairs plus literal tails."""
    parts = []
    for c, kind in values:
        if kind == "text":
            parts.append(sql_text_literal(c))
        elif kind == "number":
            parts.append(sql_number_literal(c))
        else:
            parts.append(c)
    parts += [F.lit(t) for t in tail]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def master_tuple() -> Column:
    return sql_tuple(
        [
            (F.col("cig"), "text"),
            (F.col("oggetto"), "text"),
            (F.col("importo"), "number"),
            (F.col("data_pubblicazione"), "text"),
            (F.col("data_scadenza"), "text"),
            (F.col("stato"), "text"),
        ],
        ["NOW()"],
    )


def statements(rows: DataFrame, rows_per_statement: int) -> DataFrame:
    """Cut numbered rows into statements.

    ``rows`` has ``file_path, file_index, table_name, rn`` (1.. in line order within the
    file and table) and ``tuple``.  Returns one row per statement with its text."""
    stmt = rows.withColumn("statement_no", ((F.col("rn") - 1) / F.lit(rows_per_statement)).cast("bigint") + 1)
    cols = {name: ", ".join(c for c in columns) for name, columns in SCRIPT_TABLES}
    header = F.concat(
        F.lit("INSERT INTO "),
        F.col("table_name"),
        F.lit(" ("),
        F.element_at(F.create_map(*[x for k, v in cols.items() for x in (F.lit(k), F.lit(v))]), F.col("table_name")),
        F.lit(") VALUES\n"),
    )
    grouped = stmt.groupBy("file_path", "file_index", "table_name", "statement_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list(F.struct("rn", "tuple"))).alias("_t")
    )
    order = F.element_at(F.create_map(*[x for k, v in TABLE_ORDER.items() for x in (F.lit(k), F.lit(v))]), F.col("table_name"))
    return grouped.select(
        "file_path",
        "file_index",
        "table_name",
        order.alias("table_order"),
        "statement_no",
        "rows",
        F.concat(header, F.array_join(F.transform("_t", lambda s: s["tuple"]), ",\n"), F.lit(";")).alias("text"),
    )


def write_script(spark, stmts: DataFrame, folder: str, files: int) -> None:
    """Preamble file, statement files numbered in script order, and a file that ends the script."""
    spark.createDataFrame([(line,) for line in PREAMBLE], "value string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/0_schema"
    )
    key = ["file_index", "table_order", "statement_no"]
    (
        stmts.repartitionByRange(max(1, files), *key)
        .sortWithinPartitions(*key)
        .select("text")
        .write.mode("overwrite")
        .text(f"{folder}/1_inserts")
    )
    spark.createDataFrame([("SET FOREIGN_KEY_CHECKS = 1;",)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/2_end"
    )
