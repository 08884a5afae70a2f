"""A versioned table store on plain Parquet folders.

Layout under a store root::

    data/<write or batch>/<table>.parquet/   table files, never rewritten
    _commits/<version>                       one JSON line: the version's manifest

A version's manifest maps each table to the data folders that make it up.
Publishing writes every data folder first and the commit last, so readers,
who always take the greatest committed version, see either the previous
version or the complete new one. An append adds one data folder and commits
a manifest that lists it next to the existing folders: nothing is copied. A
stopped run leaves no commit, so the previous version stays current.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import markers
from frostline.sources.schema import TABLE_NAMES, TABLES
from frostline.sources.tables import Tables


def _commits(root: str) -> str:
    return os.path.join(root, "_commits")


def data_path(root: str, folder: str, table: str) -> str:
    return os.path.join(root, "data", folder, f"{table}.parquet")


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest committed version, the only one that is read; None when nothing is committed."""
    versions = markers.names(spark, _commits(root))
    return json.loads(markers.read(spark, f"{_commits(root)}/{versions[-1]}")) if versions else None


def commit(spark: SparkSession, root: str, change: Callable[[dict], dict]) -> dict:
    """Publish the next version: ``change`` turns the tables of the one before it into its own.

    Versions are numbered 1, 2, 3 and so on, whatever the clocks say. A version's file is created without
    overwriting; if another writer took the number, ``change`` is applied again to what that writer published.
    """
    while True:
        before = current_manifest(spark, root) or {"version": f"v{0:012d}", "tables": {}}
        version = f"v{int(before['version'][1:]) + 1:012d}"
        manifest = {"version": version, "tables": change(dict(before["tables"]))}
        if markers.create_once(spark, f"{_commits(root)}/{version}", json.dumps(manifest, sort_keys=True)):
            return manifest


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def write_frames(root: str, frames: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Write ``frames`` into a new data folder that no version lists yet; returns their paths."""
    folder = uuid.uuid4().hex
    paths = {name: data_path(root, folder, name) for name in frames}
    for name, df in frames.items():
        write_table(df, paths[name])
    return {name: [path] for name, path in paths.items()}


def publish_version(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> dict:
    """Write ``frames`` and commit them as a new version; other tables stay as they are."""
    written = write_frames(root, frames)
    return commit(spark, root, lambda tables: tables | written)


def read_store_table(spark: SparkSession, manifest: dict, name: str) -> DataFrame:
    paths = manifest["tables"][name]
    return spark.read.schema(TABLES[name].schema()).parquet(*paths)


def read_store(spark: SparkSession, root: str, manifest: dict | None = None) -> Tables:
    """The tables of the current (or given) committed version."""
    manifest = manifest or current_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return Tables(**{name: read_store_table(spark, manifest, name) for name in TABLE_NAMES})


def table_digest(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of every value of every row.

    Each row hashes all its columns together with their null flags (so a NULL
    in one column never looks like a value in the next); the checksum is the
    exact decimal sum of two independent 64-bit hashes, which no row order or
    partitioning changes.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(1), *parts).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.concat_ws(
            ":",
            F.coalesce(F.sum(h1), F.lit(0)).cast("string"),
            F.coalesce(F.sum(h2), F.lit(0)).cast("string"),
        ).alias("checksum"),
    )


def append_batch(spark: SparkSession, root: str, table: str, batch: DataFrame) -> tuple[str, bool]:
    """Append ``batch`` to ``table`` in a new version, once.

    The batch folder is named by the batch's digest; if the current version
    already lists data under that folder the append already happened and
    nothing is written. Each attempt writes its own subfolder, so an attempt
    stopped half-way never blocks the next one, and a completed but
    uncommitted attempt is reused. Returns (folder, appended).
    """
    folder = batch_folder(spark, root, table, batch)
    manifest = current_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    if is_appended(manifest, table, folder):
        return folder, False
    path = _completed_attempt(spark, folder)
    if path is None:
        path = os.path.join(folder, f"attempt={uuid.uuid4().hex}")
        write_table(batch, path)
    appended = True

    def add(tables: dict) -> dict:
        nonlocal appended
        appended = not is_appended({"tables": tables}, table, folder)
        return tables | {table: [*tables[table], path]} if appended else tables

    commit(spark, root, add)
    return folder, appended


def batch_folder(spark: SparkSession, root: str, table: str, batch: DataFrame) -> str:
    """The data folder an append of ``batch`` uses: named by the batch's content digest."""
    digest = table_digest(batch).first()
    key = f"{digest['row_count']}-{hashlib.sha1(digest['checksum'].encode()).hexdigest()[:16]}"
    return data_path(root, f"append-{table}-{key}", table)


def is_appended(manifest: dict, table: str, folder: str) -> bool:
    """Whether the version ``manifest`` already holds data written under ``folder``."""
    prefix = folder.rstrip("/") + "/"
    return any(p == folder or p.startswith(prefix) for p in manifest["tables"][table])


def _completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """A subfolder of ``folder`` that a finished write left complete, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for entry in fs.listStatus(root):
        if entry.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
            return entry.getPath().toString()
    return None
