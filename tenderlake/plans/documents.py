"""Tenders as nested JSON documents of bounded size, for a website or a search service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators import star as S
from tenderlake.operators.numbering import number_rows
from tenderlake.plans import star as P
from tenderlake.plans.context import new_folder

#: Child rows of a document.
ROWS_PER_DOCUMENT = 100


def tender_documents(master: DataFrame, children: dict[str, DataFrame], rows: int = ROWS_PER_DOCUMENT) -> DataFrame:
    """One row per document: cig, part, the other master columns and a list per child table.

    A tender's child rows, in order of table and then id, are cut into parts of ``rows``; a tender
    without any has one part with empty lists.  ``children`` have the columns id and cig besides
    their own.  Rows are numbered in chunks and gathered by tender and part, so a tender with very
    many rows is spread over many tasks.  Child rows without a master row are left out."""
    own = {name: [c for c in table.columns if c != "cig"] for name, table in children.items()}
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        table.select("cig", F.col("id").alias("position"), F.lit(number).alias("table"), F.struct(*own[name]).alias(name))
        for number, (name, table) in enumerate(children.items())])
    numbered = number_rows(stacked, ["table", "position"], ["cig"], "row")
    part = F.floor((F.col("row") - 1) / rows) + 1
    gathered = numbered.groupBy("cig", part.alias("part")).agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in children])
    found = master.join(gathered, "cig", "left")
    types = dict(gathered.dtypes)
    lists = [F.coalesce(name, F.array().cast(types[name])).alias(name) for name in children]
    return found.select("cig", F.coalesce("part", F.lit(1)).cast("bigint").alias("part"), *[c for c in master.columns if c != "cig"], *lists)


def export_tender_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all stored tenders as JSON Lines files, one document a line, and reads them back."""
    tables = P.star_tables(spark, tables_dir)
    children = {spec.name: tables[spec.name].select("id", "cig", *spec.columns) for spec in S.CHILDREN}
    documents = tender_documents(tables["master"].select(*S.MASTER_COLUMNS), children)
    folder = new_folder(spark, "tender-documents")
    documents.write.json(folder)
    return spark.read.schema(documents.schema).json(folder)
