"""A run-based Parquet store for the fixed-schema tables.

Layout under one root folder::

    staging/run_id=N/      typed records of run N (parsed once, read by every table)
    master/run_id=N/       the last row per key among run N's records
    notices/run_id=N/ ...  child tables, archive and quarantine: rows added by run N
    id_marks/run_id=N/     largest id per numbered table after run N
    ledger/run_id=N/       one row per file of run N, written last
    compacted-K-*/<table>/ runs 1 to K in few files clustered by key, and the runs since
    compactions/run_id=K/  names that folder; written last by a compaction

A run only adds files, so what it writes depends on its own records and not on the
store's size.  Readers of the master take each key's row from the latest run that has
one; :meth:`StarStore.compact` does that merge once for all runs so far.  A run is
visible only once its ledger rows exist, so a run stopped before its ledger write
leaves nothing visible, and retrying it overwrites the same ``run_id=N`` folders.  A
compaction is visible only once ``compactions`` names it; the files it replaces stay
for readers that still use them.  Every write is a whole Spark job committed by the
output committer, so a lost executor only re-runs tasks.  One writer per store is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.functions.text import base_name
from tenderlake.operators import records as R
from tenderlake.operators import star as S
from tenderlake.plans.context import together

APPEND_TABLES = ("notices", "awards", "bidders", "amendments", "archive", "quarantine")
STAR_TABLES = ("master", "notices", "awards", "bidders", "amendments", "archive")
NUMBERED_TABLES = ("notices", "awards", "bidders", "amendments", "archive")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
    ]
)


MASTER_SCHEMA = (
    "cig string, oggetto string, importo double, data_pubblicazione string, data_scadenza string, stato string, "
    "created_at timestamp, run_id int"
)

#: Columns of the store's small tables.  Readers name them, as Spark would else open files first to learn them.
SMALL_TABLES = {
    "ledger": LEDGER_SCHEMA,
    "id_marks": "table_name string, max_id bigint, run_id int",
    "compactions": "folder string, run_id int",
    "pending": "file_path string, error_message string",
}

#: Size that a compaction aims at for its files.
FILE_BYTES = 128 << 20


class StoreState(NamedTuple):
    """What a reader sees: runs up to ``last``, those up to ``compacted`` as one, in ``folder``."""

    last: int
    compacted: int
    folder: str


class StarStore:
    """Reader and writer of one store root (a local path or any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: int | None = None, folder: str = "") -> str:
        p = "/".join(filter(None, (self.root, folder, table)))
        return p if run_id is None else f"{p}/run_id={run_id}"

    def written(self, table: str, folder: str = "", run_id: int | None = None) -> DataFrame | None:
        """A table as it is stored, of all runs or of one; None if that was never written."""
        reader = self.spark.read.schema(SMALL_TABLES[table]) if table in SMALL_TABLES else self.spark.read
        try:
            return reader.parquet(self.path(table, run_id, folder))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    # -- ledger -----------------------------------------------------------------
    def ledger(self) -> DataFrame:
        df = self.written("ledger")
        if df is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return df.select(*LEDGER_SCHEMA.fieldNames())

    def last_run(self) -> int:
        """The last run with ledger rows, 0 if none.  Run ids are gap-free: a stopped run's
        id is taken again by the next one."""
        df = self.written("ledger")
        return 0 if df is None else int(df.agg(F.max("run_id")).first()[0] or 0)

    def state(self) -> StoreState:
        last = self.last_run()
        marks = self.written("compactions")
        if marks is None:
            return StoreState(last, 0, "")
        newest = marks.agg(F.max(F.struct("run_id", "folder"))).first()[0]
        return StoreState(max(last, newest["run_id"]), newest["run_id"], newest["folder"])

    # -- reading committed tables ------------------------------------------------
    def rows(self, name: str, first: int = 1, last: int | None = None, state: StoreState | None = None) -> DataFrame | None:
        """Rows that committed runs added to a table, with their ``run_id``; None if the table
        was never written.  A compacted table's older rows carry the compaction's run."""
        state = state or self.state()
        df = self.written(name, state.folder if name in STAR_TABLES else "")
        last = state.last if last is None else min(last, state.last)
        return None if df is None else df.filter(F.col("run_id").between(first, last))

    def table(self, name: str, first: int = 1, last: int | None = None, state: StoreState | None = None) -> DataFrame | None:
        df = self.rows(name, first, last, state)
        return None if df is None else df.drop("run_id")

    def master(self, last: int | None = None, state: StoreState | None = None) -> DataFrame:
        """The master after run ``last`` (default: the latest), with each row's load time and
        run; without rows when no record had a key yet.  A later run's row replaces an earlier one's."""
        state = state or self.state()
        rows = self.rows("master", last=last, state=state)
        if rows is None:
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        if (state.last if last is None else last) <= max(state.compacted, 1):
            return rows  # a single run's rows have one row per key
        columns = [c for c in rows.columns if c != "cig"]
        merged = rows.groupBy("cig").agg(F.max_by(F.struct(*columns), F.col("run_id")).alias("_m"))
        return merged.select("cig", "_m.*")

    # -- compaction --------------------------------------------------------------
    def data_files(self, state: StoreState | None = None) -> dict[str, tuple[int, int]]:
        """Per table: how many data files a reader of all its rows opens, and their bytes."""
        state = state or self.state()
        found = {}
        for name in STAR_TABLES:
            if self.written(name, state.folder) is None:
                found[name] = (0, 0)
                continue
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            files = files.load(self.path(name, folder=state.folder)).filter(F.col("run_id") <= state.last)
            found[name] = tuple(files.agg(F.count("path"), F.coalesce(F.sum("length"), F.lit(0))).first())
        return found

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge all committed runs into few files per table, clustered by key so that a lookup
        skips most of them.  Rows and ids stay as they are; runs load on from here."""
        state = self.state()
        if state.last == state.compacted:
            return
        folder = f"compacted-{state.last}-{uuid.uuid4().hex[:8]}"
        for name, (count, size) in self.data_files(state).items():
            if not count:
                continue
            rows = self.master(state=state).drop("run_id") if name == "master" else self.table(name, state=state)
            order = [c for c in ("cig", "id") if c in rows.columns]
            files = min(count, size // file_bytes + 1)
            clustered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
            clustered.write.parquet(self.path(name, state.last, folder))
        mark = self.spark.createDataFrame([(folder,)], "folder string").coalesce(1)
        mark.write.mode("append").parquet(self.path("compactions", state.last))

    def max_ids(self, last: int) -> dict[str, int]:
        """Largest id per numbered table after run ``last``, from the id marks (one small row per
        table and run), so a new run never scans the stored rows.  Each load marks all tables, so its
        own marks are enough; a run that only recorded a ledger has none."""
        found = {}
        own = self.written("id_marks", run_id=last) if last else None
        marks = self.written("id_marks") if last and own is None else None
        if own is not None:
            found = {r["table_name"]: r["max_id"] for r in own.collect()}
        if marks is not None:
            found = dict(marks.filter(F.col("run_id") <= last).groupBy("table_name").agg(F.max("max_id")).collect())
        return {name: int(found.get(name) or 0) for name in NUMBERED_TABLES}

    def write_id_marks(self, run_id: int, previous: dict[str, int], typed: DataFrame) -> None:
        """Record, per numbered table, the largest id after this run.  Ids have no gaps, so it is the
        previous mark and the number of rows that the run's records give."""
        added = {spec.name: F.count_if(S.feeds(spec)) for spec in S.CHILDREN} | {"archive": F.count(F.lit(1))}
        marks = [F.struct(F.lit(name).alias("table_name"), (added[name] + mark).alias("max_id")) for name, mark in previous.items()]
        self.write(typed.agg(F.array(*marks).alias("_marks")).select(F.inline("_marks")), "id_marks", run_id)

    # -- writing -----------------------------------------------------------------
    def write(self, df: DataFrame, table: str, run_id: int, folder: str = "") -> None:
        df.write.mode("overwrite").parquet(self.path(table, run_id, folder))

    def write_ledger(self, rows: DataFrame, run_id: int) -> None:
        rows.select(*[c for c in LEDGER_SCHEMA.fieldNames() if c != "run_id"]).write.mode("overwrite").parquet(
            self.path("ledger", run_id)
        )


def file_stats(classified: DataFrame) -> DataFrame:
    """Per file: records (valid objects, keyless included) and bad (non-blank, non-record) lines."""
    return classified.groupBy("file_path").agg(
        F.count(F.when(F.col("status") == "record", 1)).alias("record_count"),
        F.count(F.when(F.col("status").isin("not_object", "invalid_json"), 1)).alias("bad_lines"),
    )


def pending_files(store: StarStore, lines: DataFrame, files: DataFrame | None, run_id: int) -> DataFrame | None:
    """Files this run takes on, written once as a small table of ``file_path`` and
    ``error_message`` (set for a file that isn't UTF-8 text); None when nothing is pending.

    The written table carries its real size, so the planner broadcasts it into the
    line filter when it is small and shuffles both sides when it is not."""
    done = store.ledger().filter(F.col("status") == "completed").select("file_path")
    todo = R.scanned(lines).join(done, "file_path", "left_anti")
    if files is not None:
        todo = todo.join(files, "file_path", "left_semi")
    broken = F.min(F.when(~F.is_valid_utf8("line"), F.col("line_no")))
    error = F.concat(F.lit("line "), broken.cast("string"), F.lit(" is not valid UTF-8"))
    store.write(todo.groupBy("file_path").agg(error.alias("error_message")), "pending", run_id)
    todo = store.written("pending", run_id=run_id)
    return None if todo.isEmpty() else todo


def run_ledger(stats: DataFrame, todo: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Ledger rows of a run: its files with their counts, or with the error that kept them out."""
    failed = F.col("error_message").isNotNull()
    return stats.join(todo, "file_path", "right").fillna(0, ["record_count", "bad_lines"]).select(
        F.lit(None).cast("bigint").alias("entry_id"),
        "file_path",
        base_name(F.col("file_path")).alias("file_name"),
        F.when(failed, "failed").otherwise("completed").alias("status"),
        F.lit(run_ts).cast("timestamp_ntz").alias("processed_at"),
        "error_message",
        "record_count",
        "bad_lines",
    )


def load_star_run(
    store: StarStore,
    lines: DataFrame,
    files: DataFrame | None = None,
    run_ts: _dt.datetime | None = None,
    stop_before_ledger: bool = False,
    ledger_rows: DataFrame | None = None,
    classified: DataFrame | None = None,
    skipped: DataFrame | None = None,
) -> int | None:
    """Load one run into the store and return its run id (None when nothing to load).

    ``lines`` is a lines frame; ``files`` (a frame with ``file_path``) restricts the
    run to those of its files.  Files completed in the store's ledger are left out.  A
    file that isn't UTF-8 text is recorded as failed, gives no rows, and is tried again
    by the next run.  The run's rows are added to the tables, among them one master row
    per key (its last record in canonical order), and the ledger rows come last.
    ``ledger_rows`` (columns of :func:`seed_ledger`) replace the generated ledger rows,
    to record a load whose history was kept elsewhere.  ``classified`` may pass in an
    existing classification of ``lines`` (see ``records.classify_lines``).  ``skipped`` are
    ledger rows of files that need no load, to be recorded with the run's own.  ``run_ts``
    stands for the clock; without it, the ledger has the time at which the run's data was stored.
    """
    stored_at, run_ts = run_ts, run_ts or _dt.datetime.now()
    state = store.state()
    run_id = state.last + 1
    todo = pending_files(store, lines, files, run_id)
    if todo is None:
        return None
    readable = todo.filter("error_message IS NULL")
    if classified is None:
        classified = R.classify_lines(lines.join(readable, "file_path", "left_semi"))
    else:
        classified = classified.join(readable, "file_path", "left_semi")

    # Parse once: every later table reads pruned columns of this staging copy.
    lines_with_fields = S.typed_lines(classified)
    store.write(lines_with_fields, "staging", run_id)
    staged = store.spark.read.schema(lines_with_fields.schema).parquet(store.path("staging", run_id))
    typed = S.records_of(staged)

    starts = store.max_ids(state.last)

    def master() -> DataFrame:
        merged = S.merge_last_wins(S.master_candidates(typed)).select(*S.MASTER_COLUMNS)
        return merged.withColumn("created_at", F.lit(run_ts).cast("timestamp"))

    tables = {spec.name: partial(S.child_rows, typed, spec, starts[spec.name]) for spec in S.CHILDREN}
    tables |= {"archive": partial(S.archive_rows, typed, starts["archive"]), "master": master}
    together(
        store.spark,
        lambda: store.write(R.quarantine(staged), "quarantine", run_id),
        lambda: store.write_id_marks(run_id, starts, typed),
        *[lambda name=name, rows=rows: store.write(rows(), name, run_id, state.folder) for name, rows in tables.items()])

    if stop_before_ledger:
        return run_id
    if ledger_rows is not None:
        seed_ledger(store, ledger_rows, run_id)
    else:
        ledger = run_ledger(file_stats(staged), todo, stored_at or _dt.datetime.now())
        store.write_ledger(ledger if skipped is None else ledger.unionByName(skipped), run_id)
    return run_id


def seed_ledger(store: StarStore, ledger: DataFrame, run_id: int) -> None:
    """Record an externally kept ledger (``entry_id, file_path, file_name, status,
    processed_at, error_message``) as the ledger rows of ``run_id``."""
    store.write_ledger(
        ledger.select(
            F.col("entry_id").cast("bigint"),
            "file_path",
            "file_name",
            "status",
            F.col("processed_at").cast("timestamp_ntz"),
            "error_message",
            F.lit(None).cast("bigint").alias("record_count"),
            F.lit(None).cast("bigint").alias("bad_lines"),
        ),
        run_id,
    )


def read_star_tables(store: StarStore) -> dict[str, DataFrame]:
    """The committed fixed-schema tables (master without its load times)."""
    state = store.state()
    out = {"master": store.master(state=state).select(*S.MASTER_COLUMNS)}
    for name in APPEND_TABLES:
        t = store.table(name, state=state)
        if t is not None:
            out[name] = t
    return out
