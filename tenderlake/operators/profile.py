"""Majority-vote schema inference over JSON records.

Records are turned into *entries*: one row per (record, normalised top-level field)
with the written position, the original key, the parsed value and its written text.
Field names are lower-cased with spaces as underscores; when two keys of one record
normalise alike, the one written last wins (resolved inside the row, no shuffle).

Every vote, length and position is a partial aggregate grouped by field, so fields
present in every record (such as the key) combine map-side.  Only to name the columns of
a table is the profile, one row per column, brought to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions import cleaning as C
from tenderlake.operators import records as R
from tenderlake.operators.numbering import end_of_first_n, first_n_per_group
from tenderlake.plans.context import stage

# Rows per file taken for inference.
SAMPLE_ROWS_PER_FILE = 10_000

# Longest text width; a width above TEXT_THRESHOLD becomes TEXT.
MAX_VARCHAR_WIDTH = 16383
TEXT_THRESHOLD = 1000

# Names over this many characters are shortened to their first SHORT_NAME_CHARS letters or digits.
MAX_NAME_CHARS = 64
SHORT_NAME_CHARS = 8

# Column names the wide table uses for lineage.
LINEAGE_COLUMNS = ("created_at", "source_file", "batch_id")


def normalize_name(key: Column) -> Column:
    return F.replace(F.lower(key), F.lit(" "), F.lit("_"))


def keep_last_per_field(entries: Column) -> Column:
    """Of entries sharing a ``field``, keep the one written last.

    ``entries`` is referred to several times, so it should be a column of its own and not the
    expression that parses it.  Most records have no such entries and are left as they are."""
    fields = F.transform(entries, lambda e: e["field"])
    folded = F.aggregate(
        entries,
        F.slice(entries, 1, 0),
        lambda acc, e: F.concat(F.filter(acc, lambda x: x["field"] != e["field"]), F.array(e)),
    )
    return F.when(F.size(F.array_distinct(fields)) < F.size(entries), folded).otherwise(entries)


def normalized_entries(recs: DataFrame) -> DataFrame:
    """One row per record and normalised field: line_id, order columns, pos (written
    position), original, field, value (variant) and text (written JSON text)."""
    values = F.from_json(F.col("raw_json"), "map<string,variant>")
    texts = F.from_json(F.col("raw_json"), "map<string,string>")
    entries = F.transform(
        F.map_entries(values),
        lambda e, i: F.struct(
            i.alias("pos"), e["key"].alias("original"), normalize_name(e["key"]).alias("field"), e["value"].alias("value")
        ),
    )
    parsed = recs.select("line_id", *R.ORDER, texts.alias("_texts"), entries.alias("_entries"))
    exploded = parsed.select("line_id", *R.ORDER, "_texts", F.explode(keep_last_per_field(F.col("_entries"))).alias("_e"))
    return exploded.select(
        "line_id",
        *R.ORDER,
        "_e.pos",
        "_e.original",
        "_e.field",
        "_e.value",
        F.element_at(F.col("_texts"), F.col("_e.original")).alias("text"),
    )


def normalize_field_names(recs: DataFrame) -> DataFrame:
    """Entries with each value as compact JSON text: strings quoted, other values as
    written (object keys and number spelling kept), JSON null as 'null'."""
    e = normalized_entries(recs)
    value = F.col("value")
    written = F.when(C.is_string(value) | F.is_variant_null(value), F.to_json(value)).otherwise(F.col("text"))
    return e.select("line_id", "field", "original", written.alias("value_json"))


def sample_per_file(recs: DataFrame, n: int = SAMPLE_ROWS_PER_FILE) -> DataFrame:
    """The first ``n`` records of each file by line number, with their rank."""
    return first_n_per_group(recs, "file_path", "line_no", n, name="rank")


def sampled(recs: DataFrame, n: int = SAMPLE_ROWS_PER_FILE) -> DataFrame:
    """The records of :func:`sample_per_file` without their rank.

    Where each file's sample ends is a small table, which is stored so that the planner sees its
    size and the records themselves aren't moved."""
    ends = stage(end_of_first_n(recs, "file_path", "line_no", n), "sample-ends")
    return recs.join(ends, "file_path").filter(F.col("line_no") <= F.col("end")).select(*recs.columns)


def file_statistics(entries: DataFrame) -> DataFrame:
    """One pass over the entries: per file, field and voted type the votes, the first vote with its
    written position, and the longest string.  Null values do not vote.

    These are numbers alone, which a hash table takes in as they come; the smallest of structs would
    need all entries sorted."""
    value, kind = F.col("value"), F.col("_kind")
    kinds = entries.filter(value.isNotNull() & ~F.is_variant_null(value)).withColumn("_kind", F.schema_of_variant(value))
    voted = kinds.select(
        "field", C.voted_type(kind).alias("type"), *R.ORDER, "line_id",
        (F.shiftleft(F.col("line_no").cast("bigint"), 32) + F.col("pos")).alias("_place"),
        F.when(kind == "STRING", F.length(C.as_string(value))).alias("_strlen"))
    return voted.groupBy("field", "type", "arrival_ts", "file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("line_no"), F.min_by("line_id", "line_no").alias("line_id"),
        F.min("_place").alias("_place"), F.max("_strlen").alias("_strlen"))


def statistics_of(per_file: DataFrame) -> DataFrame:
    """Per (field, voted type) over the files of :func:`file_statistics`: the votes, the first vote
    (canonical order, then line_id), the first vote's written position, and the longest string."""
    return per_file.groupBy("field", "type").agg(
        F.sum("_n").alias("n"),
        F.min(F.struct(*R.ORDER, "line_id")).alias("_first"),
        F.min(F.struct("arrival_ts", "file_path", "_place")).alias("_fv"),
        F.max("_strlen").alias("_len"),
    )


def field_type_stats(entries: DataFrame) -> DataFrame:
    """Votes and lengths per (field, voted type).  Everything else derives from this small table, so
    the entries are read once."""
    return statistics_of(file_statistics(entries))


def field_type_histogram(entries: DataFrame) -> DataFrame:
    return field_type_stats(entries).select("field", "type", "n", F.col("_first.line_id").alias("first_seen"), "_first")


def field_max_length(entries: DataFrame) -> DataFrame:
    return lengths_of(field_type_stats(entries))


def lengths_of(stats: DataFrame) -> DataFrame:
    return stats.groupBy("field").agg(F.coalesce(F.max("_len"), F.lit(0)).cast("bigint").alias("max_len"))


def majority_of(stats: DataFrame) -> DataFrame:
    """Per field: the type with most votes (ties to the earliest first vote) and its
    position by first vote (then written order within that record)."""
    ranked = stats.withColumn(
        "_rk", F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc("_first")))
    ).filter(F.col("_rk") == 1)
    first_vote = stats.groupBy("field").agg(F.min("_fv").alias("_fv"))
    positioned = first_vote.withColumn("position", F.row_number().over(Window.orderBy("_fv")).cast("bigint"))
    return ranked.join(positioned.select("field", "position"), "field").select("field", "type", "position", "n")


def majority_type(entries: DataFrame) -> DataFrame:
    return majority_of(field_type_stats(entries))


def column_type(type_name: Column, max_len: Column) -> Column:
    width = F.least(F.lit(2) * max_len, F.lit(MAX_VARCHAR_WIDTH))
    return F.when(
        type_name == "VARCHAR",
        F.when(width > TEXT_THRESHOLD, F.lit("TEXT")).otherwise(F.concat(F.lit("VARCHAR("), width.cast("string"), F.lit(")"))),
    ).otherwise(type_name)


def size_column_types(majority: DataFrame, lengths: DataFrame) -> DataFrame:
    return majority.join(lengths, "field", "left").select(
        "field", column_type(F.col("type"), F.coalesce("max_len", F.lit(0))).alias("column_type")
    )


def base_column_name(field: Column) -> Column:
    """'-' to '_', keep Unicode letters, digits and '_'; long names shortened."""
    kept = F.regexp_replace(F.replace(field, F.lit("-"), F.lit("_")), r"[^\p{L}\p{N}_]", "")
    short = F.substring(F.regexp_replace(kept, r"[^\p{L}\p{N}]", ""), 1, SHORT_NAME_CHARS)
    return F.when(F.length(kept) > MAX_NAME_CHARS, short).otherwise(kept)


KEY_COLUMN = "cig"


def unique_names(bases: Iterable[tuple[str, str]], reserved: Iterable[str] = LINEAGE_COLUMNS) -> list[tuple[str, str]]:
    """Give each (field, base name), in order, the base name or the base plus the
    smallest suffix 1, 2, ... not yet taken.  The key column's name is the key field's own.
    Works on per-field metadata."""
    taken = {*reserved, KEY_COLUMN}
    out = []
    for field, base in bases:
        name, k = base, 0
        while name in taken and field != KEY_COLUMN:
            k += 1
            name = f"{base}{k}"
        taken.add(name)
        out.append((field, name))
    return out


def sanitize_columns(spark: SparkSession, majority: DataFrame) -> DataFrame:
    """Column names for profiled fields, in position order, unique against earlier
    fields and the lineage columns."""
    rows = collect_fields(majority.select("field", "position", base_column_name(F.col("field")).alias("base")))
    named = unique_names((r["field"], r["base"]) for r in rows)
    return spark.createDataFrame(named, "field string, column_name string")


def collect_fields(per_field: DataFrame) -> list:
    """A table's columns in position order: schema metadata, one row per column."""
    return per_field.orderBy("position").collect()


PROFILE_SCHEMA = "field string, type string, position bigint, column_name string, column_type string, max_len bigint"


def profile(spark: SparkSession, entries: DataFrame) -> DataFrame:
    """One row per field: field, type, position, column_name, column_type, max_len.

    The votes and lengths are computed in one distributed pass; the per-field result
    is collected once to assign unique column names in position order."""
    return profile_of(spark, file_statistics(entries))


def profile_of(spark: SparkSession, per_file: DataFrame) -> DataFrame:
    """The :func:`profile` of the files whose :func:`file_statistics` are given."""
    stats = stage(statistics_of(per_file), "field-statistics")
    majority = majority_of(stats).drop("n")
    lengths = lengths_of(stats)
    per_field = majority.join(lengths, "field", "left").select(
        "field",
        "type",
        "position",
        base_column_name(F.col("field")).alias("base"),
        column_type(F.col("type"), F.coalesce("max_len", F.lit(0))).alias("column_type"),
        F.coalesce("max_len", F.lit(0)).alias("max_len"),
    )
    rows = collect_fields(per_field)
    names = dict(unique_names((r["field"], r["base"]) for r in rows))
    data = [(r["field"], r["type"], r["position"], names[r["field"]], r["column_type"], r["max_len"]) for r in rows]
    return spark.createDataFrame(data, PROFILE_SCHEMA)


def full_data_profile(entries: DataFrame) -> DataFrame:
    """Votes and lengths over every record: type, its votes, all votes, longest string."""
    hist = stage(field_type_stats(entries), "field-statistics")
    ranked = hist.withColumn(
        "_rk", F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc("_first")))
    )
    totals = hist.groupBy("field").agg(F.sum("n").cast("bigint").alias("total"))
    best = ranked.filter(F.col("_rk") == 1).select("field", "type", F.col("n").alias("votes"))
    lengths = lengths_of(hist)
    return (
        best.join(totals, "field")
        .join(lengths, "field", "left")
        .select(
            "field",
            "type",
            "votes",
            "total",
            F.coalesce("max_len", F.lit(0)).alias("max_len"),
            column_type(F.col("type"), F.coalesce("max_len", F.lit(0))).alias("column_type"),
        )
    )


def merge_mappings(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Field registry: the newer run's entry where it saw the field, else the older."""
    keep_old = older.join(newer.select("field"), "field", "left_anti")
    return newer.select("field", "column_name", "column_type").unionByName(keep_old.select("field", "column_name", "column_type"))


def schema_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Fields that are new in the newer profile or whose column type changed."""
    o = older.select("field", F.col("column_type").alias("stored_type"))
    joined = newer.join(o, "field", "left")
    changed = F.col("stored_type").isNull() | (F.col("stored_type") != F.col("column_type"))
    return joined.filter(changed).select("field", "stored_type", F.col("column_type").alias("latest_type"))
