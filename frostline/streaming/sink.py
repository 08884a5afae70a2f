"""An upsert sink for streaming aggregations without a transactional table format.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key that changed. The sink writes those rows, tagged with the batch
id, to a new folder ``updates/batch=<id>/attempt=<uuid>``; a write is complete
once Spark's commit marker is in it. A batch replayed after a restart finds
its completed attempt and writes nothing, so no batch is applied twice and
nothing is ever overwritten or removed. The table's current state is the
newest row per key over the completed attempts. Every ``compact_every``
batches the updates up to that batch are merged into
``compacted/upto=<id>/attempt=<uuid>``, and readers start from the newest
complete compaction, so the number of folders read stays bounded.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def completed_attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    """``{n: path}`` for subfolders ``<name>=n`` of ``folder`` holding a completed attempt."""
    _, root, fs = _fs(spark, folder)
    found: dict[int, str] = {}
    for entry in fs.listStatus(root) if fs.exists(root) else []:
        name = entry.getPath().getName()
        if "=" in name and (attempt := completed_attempt(spark, entry.getPath().toString())):
            found[int(name.split("=", 1)[1])] = attempt
    return found


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt in ``folder`` whose write was completed, if any."""
    jvm, root, fs = _fs(spark, folder)
    attempts = [entry.getPath() for entry in fs.listStatus(root)] if fs.exists(root) else []
    return next((a.toString() for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(a, "_SUCCESS"))), None)


def write_once(df: DataFrame, folder: str, number: int, label: str) -> str:
    """Write ``df`` as ``folder/<label>=number/attempt=<uuid>`` unless one is already complete.

    Only the batch's own folder is looked at, however many came before it.
    """
    own = os.path.join(folder, f"{label}={number:012d}")
    done = completed_attempt(df.sparkSession, own)
    if done:
        return done
    path = os.path.join(own, f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path


class UpsertSink:
    """The newest row for each value of ``keys``."""

    def __init__(self, root: str, *keys: str, compact_every: int = 50):
        self.root = root
        self.keys = keys
        self.compact_every = compact_every

    @property
    def updates(self) -> str:
        return os.path.join(self.root, "updates")

    @property
    def compacted(self) -> str:
        return os.path.join(self.root, "compacted")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store the batch's changed rows under its id, once."""
        write_once(batch.withColumn("_batch", F.lit(batch_id).cast("long")), self.updates, batch_id, "batch")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_cols = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        newest = F.max(F.struct("_batch", *value_cols)).alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in ["_batch", *value_cols]]
        )

    def _read(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        compactions = {n: p for n, p in completed_attempts(spark, self.compacted).items() if upto is None or n <= upto}
        base = max(compactions) if compactions else None
        updates = {
            n: p
            for n, p in completed_attempts(spark, self.updates).items()
            if (base is None or n > base) and (upto is None or n <= upto)
        }
        paths = ([compactions[base]] if base is not None else []) + [updates[n] for n in sorted(updates)]
        if not paths:
            return None
        return spark.read.parquet(*paths)

    def compact(self, spark: SparkSession, upto: int) -> None:
        rows = self._read(spark, upto)
        if rows is not None:
            write_once(self._latest(rows), self.compacted, upto, "upto")

    def table(self, spark: SparkSession) -> DataFrame | None:
        """Current state: the newest row per key (None before the first batch)."""
        rows = self._read(spark)
        return None if rows is None else self._latest(rows).drop("_batch")
