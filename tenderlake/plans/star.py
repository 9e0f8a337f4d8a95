"""Fixed-schema jobs over a feed-lines table: parsing, projections, loads and reports.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.  Loads write a run-based store
(:mod:`tenderlake.sinks.warehouse`) under the session's shared folder and return
what they read back from it.
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators import ledger as L
from tenderlake.operators import records as R
from tenderlake.operators import star as S
from tenderlake.plans.context import input_state, new_folder, read_table
from tenderlake.sinks import republished
from tenderlake.sinks import warehouse as W
from tenderlake.sources.feed import lines_from_table, scan_json_tree as _scan_json_tree


_LOCK = threading.RLock()

# Reference SQL (DuckDB dialect) for the file-level jobs, over the input tables
# registered as views under their names; tests compare the jobs with these.
SCAN_JSON_TREE_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS lines
FROM feed_lines
WHERE file_path LIKE '%.json'
GROUP BY file_path
"""

SKIP_IMPORTED_FILES_SQL = """
SELECT DISTINCT f.file_path
FROM feed_lines f
WHERE f.file_path LIKE '%.json'
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = f.file_path)
"""

RETRY_FAILED_FILES_SQL = """
SELECT f.file_path,
       EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = f.file_path AND l.status = 'failed') AS retry
FROM (SELECT DISTINCT file_path FROM feed_lines WHERE file_path LIKE '%.json') f
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = f.file_path AND l.status = 'completed')
"""

LEDGER_FILE_STATUS_SQL = """
SELECT file_path, status, attempts, error_message
FROM (
  SELECT file_path, status, error_message,
         count(*) OVER (PARTITION BY file_path) AS attempts,
         row_number() OVER (PARTITION BY file_path ORDER BY processed_at DESC, entry_id DESC) AS rk
  FROM load_ledger
)
WHERE rk = 1
"""


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_from_table(read_table(spark, tables_dir, "feed_lines"))


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")


_STAGED: dict[tuple[str, str, str], str] = {}


def _staged(spark: SparkSession, tables_dir: str, label: str, build) -> DataFrame:
    """Write ``build()`` once per session and input folder to the shared folder and
    read it back: the feed is parsed once, and later jobs read pruned columns."""
    key = (spark.sparkContext.applicationId, input_state(spark, tables_dir, "feed_lines", "load_ledger"), label)
    with _LOCK:
        path = _STAGED.get(key)
        if path is None:
            path = new_folder(spark, label)
            build().write.parquet(path)
            _STAGED[key] = path
    return spark.read.parquet(path)


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank scanned lines with status and parsed value (see ``classify_lines``)."""
    return _staged(
        spark,
        tables_dir,
        "parsed-lines",
        lambda: R.not_blank(R.classify_lines(feed(spark, tables_dir))),
    )


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "typed-lines", lambda: S.typed_lines(classified(spark, tables_dir)))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.records_of(typed_lines(spark, tables_dir))


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.records(classified(spark, tables_dir))


# -- scans, parsing and routing ------------------------------------------------------


def scan_json_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_json_tree(feed(spark, tables_dir))


def parse_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.records(classified(spark, tables_dir)).select("line_id", "file_path", "line_no", "raw_json")


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quarantine(classified(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quarantine_summary(R.quarantine(classified(spark, tables_dir)))


def route_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).select("line_id", "kind", "target")


def filter_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(F.col("cig").isNotNull()).select("line_id", "cig")


def tag_lineage(spark: SparkSession, tables_dir: str, run_epoch: int | None = None) -> DataFrame:
    lines = feed(spark, tables_dir)
    epoch = int(_dt.datetime.now().timestamp()) if run_epoch is None else int(run_epoch)
    recs = parsed_records(spark, tables_dir)
    return R.tag_lineage(recs, R.file_order(R.scanned(lines)), epoch)


# -- projections ---------------------------------------------------------------------


def project_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.project_master(typed(spark, tables_dir))


def _child(spark: SparkSession, tables_dir: str, spec: S.TableSpec) -> DataFrame:
    return S.child_rows(typed(spark, tables_dir), spec).drop("line_id")


def project_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _child(spark, tables_dir, S.NOTICES)


def project_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _child(spark, tables_dir, S.AWARDS)


def project_bidders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _child(spark, tables_dir, S.BIDDERS)


def project_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _child(spark, tables_dir, S.AMENDMENTS)


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.archive_rows(typed(spark, tables_dir)).drop("line_id")


def upsert_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.upsert_last_wins(None, typed(spark, tables_dir)).drop("ord")


def upsert_merge_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.upsert_merge_mode(typed(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = typed(spark, tables_dir).filter(F.col("cig").isNotNull())
    return keyed.agg(F.count_distinct("cig").alias("tenders"))


def distinct_keys_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per record kind (partial aggregate)."""
    keyed = typed(spark, tables_dir).filter(F.col("cig").isNotNull())
    return keyed.groupBy("kind").agg(F.approx_count_distinct("cig", rsd).cast("bigint").alias("approx_keys"))


def key_collation_groups(spark: SparkSession, tables_dir: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Exact keys that collide once case and accents are ignored."""
    keys = typed(spark, tables_dir).filter(F.col("cig").isNotNull()).select("cig").distinct()
    keys = keys.withColumn("_ck", F.collate(F.col("cig"), collation))
    groups = (
        keys.groupBy("_ck")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.col("cig")).alias("group_key"))
        .filter(F.col("_n") > 1)
    )
    return keys.join(groups, "_ck").select("cig", "group_key")


# -- ledgers and reports -------------------------------------------------------------


def skip_imported_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.skip_imported_files(R.scan_files(feed(spark, tables_dir)), load_ledger(spark, tables_dir))


def retry_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.retry_failed_files(R.scan_files(feed(spark, tables_dir)), load_ledger(spark, tables_dir))


def ledger_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_attempt(load_ledger(spark, tables_dir))


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.import_summary(feed(spark, tables_dir), classified(spark, tables_dir))


def file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after loading every pending file (counts from the loaded records)."""
    lines = feed(spark, tables_dir)
    ledger = load_ledger(spark, tables_dir)
    todo = L.pending_files(R.scan_files(lines), ledger)
    counts = L.file_counts(lines, classified(spark, tables_dir)).select("file_path", F.col("records").alias("record_count"))
    loaded = todo.join(counts, "file_path", "left").fillna(0, ["record_count"])
    return L.ledger_after_run(ledger, loaded)


# -- loads into a store --------------------------------------------------------------

_STORES: dict[tuple[str, str, str], str] = {}


def _memo_store(spark: SparkSession, tables_dir: str, label: str, build) -> W.StarStore:
    """Build a store once per session, input folder and scenario."""
    key = (spark.sparkContext.applicationId, input_state(spark, tables_dir, "feed_lines", "load_ledger"), label)
    with _LOCK:
        root = _STORES.get(key)
        if root is None:
            root = new_folder(spark, label)
            build(W.StarStore(spark, root))
            _STORES[key] = root
    return W.StarStore(spark, root)


def full_store(spark: SparkSession, tables_dir: str) -> W.StarStore:
    """The whole feed loaded into an empty store in one run."""
    return _memo_store(
        spark,
        tables_dir,
        "star",
        lambda st: W.load_star_run(st, feed(spark, tables_dir), classified=classified(spark, tables_dir)),
    )


#: The run that holds what an earlier ledger records; a later one exists only if files were pending.
HISTORY_RUN = 1


def _load_history(store: W.StarStore, lines: DataFrame, ledger: DataFrame) -> None:
    """Run 1: the files the given ledger records as completed, with that ledger as history."""
    done = L.completed_paths(ledger).join(R.scan_files(lines), "file_path", "left_semi")
    if W.load_star_run(store, lines, files=done, ledger_rows=ledger) is None:
        W.seed_ledger(store, ledger, HISTORY_RUN)


def incremental_store(spark: SparkSession, tables_dir: str) -> W.StarStore:
    """Run 1 loads the ledger's completed files; run 2 loads every other scanned file."""

    def build(store: W.StarStore) -> None:
        lines, ledger = feed(spark, tables_dir), load_ledger(spark, tables_dir)
        _load_history(store, lines, ledger)
        W.load_star_run(store, lines)

    return _memo_store(spark, tables_dir, "star-incremental", build)


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return W.read_star_tables(full_store(spark, tables_dir))


def star_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_tables(spark, tables_dir)["master"]


def star_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file that the second run loads; none when nothing was pending."""
    ledger = incremental_store(spark, tables_dir).ledger()
    return ledger.filter(F.col("run_id") > HISTORY_RUN).select("file_path", "record_count", "bad_lines")


def load_skip_republished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned file with the copy that was loaded instead, if any, and its loaded records."""

    def build(store: W.StarStore) -> None:
        republished.load_without_copies(store, feed(spark, tables_dir), classified(spark, tables_dir))

    return republished.loaded_files(_memo_store(spark, tables_dir, "star-no-copies", build))


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = W.read_star_tables(incremental_store(spark, tables_dir))
    parts = [tables[spec.name].select(F.lit(spec.name).alias("table_name"), "id", "line_id") for spec in S.CHILDREN]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_interrupted_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a run of the pending files before its ledger write, then run it again."""

    def build(store: W.StarStore) -> None:
        lines, ledger = feed(spark, tables_dir), load_ledger(spark, tables_dir)
        W.seed_ledger(store, ledger, 1)
        parsed = classified(spark, tables_dir)
        W.load_star_run(store, lines, stop_before_ledger=True, classified=parsed)
        W.load_star_run(store, lines, classified=parsed)

    store = _memo_store(spark, tables_dir, "star-resume", build)
    last = HISTORY_RUN + 1  # has no rows if no file was pending
    counts = [store.master().select(F.lit("master").alias("table_name"), F.count(F.lit(1)).alias("rows"))]
    for name in ("notices", "awards", "bidders", "amendments", "archive"):
        t = store.table(name, first=last)
        t = spark.range(0) if t is None else t
        counts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    new_ledger = store.ledger().filter(F.col("run_id") == last)
    counts.append(new_ledger.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ledger_new").alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _rows_and_keys(tables: dict[str, DataFrame], names) -> DataFrame:
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cig").alias("keys")).select(
            F.lit(n).alias("table_name"), "rows", "keys"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed twice into one store; the second run finds nothing pending."""

    def build(store: W.StarStore) -> None:
        lines = feed(spark, tables_dir)
        W.load_star_run(store, lines)
        W.load_star_run(store, lines)

    store = _memo_store(spark, tables_dir, "star-twice", build)
    return _rows_and_keys(W.read_star_tables(store), W.STAR_TABLES)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return _rows_and_keys(t, W.STAR_TABLES[:5]).select("table_name", "rows")


def child_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return S.child_counts(t["master"], t["bidders"], t["amendments"])


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return S.orphan_rows(t["master"], {spec.name: t[spec.name] for spec in S.CHILDREN})


PROFILED_COLUMNS = {
    "master": S.MASTER_COLUMNS,
    "notices": ["id", "cig", *S.NOTICES.columns],
    "awards": ["id", "cig", *S.AWARDS.columns],
    "bidders": ["id", "cig", *S.BIDDERS.columns],
    "amendments": ["id", "cig", *S.AMENDMENTS.columns],
    "archive": ["id", "cig", "raw_json", "source_file"],
}


def warehouse_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each stored table with type, rows and non-null count: one pass per table."""
    tables = star_tables(spark, tables_dir)
    parts = []
    for name, cols in PROFILED_COLUMNS.items():
        df = tables[name].select(*cols)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null")) for c in cols])
            ).alias("_c"),
        )
        parts.append(stacked.select("table_name", "_c.column_name", "_c.data_type", "rows", "_c.non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
