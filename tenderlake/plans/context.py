"""Where jobs read their input tables and keep the stores they build.

Input tables are Parquet folders named ``<name>.parquet`` under one tables folder.
Stores and exports go under the shared folder the session names in
``spark.checkpoint.dir``; only when that is unset (a local session) is a fresh local
folder taken and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def input_state(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Changes whenever a file of the named tables is added, removed or written anew, so that
    results kept for one state of the input are never taken for another."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(f"{tables_dir.rstrip('/')}/{{{','.join(names)}}}.parquet")
        .select("path", "length", "modificationTime")
    )
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{tables_dir}:{seen[0]}:{seen[1]}"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tenderlake-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/tenderlake/{label}-{uuid.uuid4().hex[:12]}"


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Runs steps that don't need each other, such as writing the tables of one load, at the same
    time: a small load's steps mostly wait for jobs to start and end.  Ends when all have ended;
    if any failed, with the first one's error."""
    with ThreadPoolExecutor(len(steps)) as threads:
        running = [threads.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Later plans read the written copy: its lineage is cut, its work is not repeated
    by every branch that uses it, and the planner sees its true size."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
