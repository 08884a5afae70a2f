"""Snapshots (backups) of the eight tables and their verified restore.

A snapshot is a folder named by the run's UTC instant to the second, holding
every table as zstd-compressed Parquet and, written last, a manifest of row
counts and order-independent checksums. A restore copies a snapshot into a
separate target, refuses the primary location, and re-computes the counts
and checksums from what it wrote, failing on any difference.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import markers, store
from frostline.plans.store import table_digest
from frostline.sources.schema import TABLE_NAMES
from frostline.sources.tables import Tables, read_table, table_path


class RestoreError(RuntimeError):
    """The restore was refused or did not match its manifest."""


def snapshot_name(now: dt.datetime) -> str:
    return "snapshot-" + now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def manifest_path(snapshot: str) -> str:
    return os.path.join(snapshot, "_manifest")


def digests(t: Tables, label: str | None = None) -> DataFrame:
    """Per table: row_count and checksum (one aggregation per table)."""
    parts = [
        table_digest(df).select(F.lit(name).alias("table_name"), "row_count", "checksum") for name, df in t.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    if label is not None:
        out = out.select(F.lit(label).alias("snapshot_name"), "table_name", "row_count", "checksum")
    return out


def snapshot_tables(spark: SparkSession, t: Tables, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Write all eight tables under a new UTC-stamped snapshot, then its manifest.

    The eight tables are written concurrently (independent jobs); the
    manifest is written only after all of them. Returns the manifest as read
    back. An existing snapshot of the same name is never overwritten: the
    write fails instead.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    name = snapshot_name(now)
    folder = os.path.join(root, name)
    with ThreadPoolExecutor(max_workers=4) as pool:
        writes = [
            pool.submit(
                lambda df=df, table=table: df.write.mode("errorifexists")
                .option("compression", "zstd")
                .parquet(table_path(folder, table))
            )
            for table, df in t.items()
        ]
        for write in writes:
            write.result()
    written = Tables(**{n: read_table(spark, folder, n) for n in TABLE_NAMES})
    digests(written, name).coalesce(1).write.mode("errorifexists").parquet(manifest_path(folder))
    return spark.read.parquet(manifest_path(folder)).orderBy("table_name")


def _same_location(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two paths name one place, however they are spelt."""
    return markers.qualified(spark, a) == markers.qualified(spark, b)


def restore_snapshot(spark: SparkSession, snapshot: str, target: str, primary: str) -> DataFrame:
    """Restore ``snapshot`` into ``target`` and verify it against the manifest.

    ``target`` is a versioned store (:mod:`frostline.plans.store`): the
    snapshot's eight tables are written and compared with the manifest, and only then committed as a new version, which replaces what readers of the target see
    without removing anything stored there before. Raises
    :class:`RestoreError` if ``target`` is the primary location (before
    writing anything) or if any restored table differs from the manifest.
    Returns one row: restore_check ('PASS') and the restored shipment count.
    """
    if _same_location(spark, target, primary):
        raise RestoreError("refusing to restore over the primary location")
    manifest = spark.read.parquet(manifest_path(snapshot))
    written = store.write_frames(target, {n: read_table(spark, snapshot, n) for n in TABLE_NAMES})
    restored = store.read_store(spark, target, {"tables": written})
    check = digests(restored).alias("r").join(manifest.alias("m"), "table_name", "full_outer")
    mismatched = check.where(
        ~F.coalesce(
            (F.col("r.row_count") == F.col("m.row_count")) & (F.col("r.checksum") == F.col("m.checksum")),
            F.lit(False),
        )
    ).count()
    shipments = restored.shipments.count()
    result = "PASS" if mismatched == 0 else "FAIL"
    out = spark.createDataFrame([(result, shipments)], "restore_check string, shipments bigint")
    if mismatched:
        raise RestoreError(f"{mismatched} restored tables differ from the snapshot manifest")
    store.commit(spark, target, lambda tables: tables | written)
    return out
