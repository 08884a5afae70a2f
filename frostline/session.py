"""Spark session settings and shared-storage locations.

All jobs run in UTC: month truncation, date casts and the as-of midnight all
follow the session time zone, so it is pinned here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every frostline job relies on. The web UI stays off: batch jobs
# report through their results and logs, and open no server. AQE re-plans joins from runtime
# sizes (broadcasting only sides measured under the threshold) and splits
# skewed shuffle partitions, which matters for the national account and the
# long-running cold-store trip that dominate some keys.
SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_session(master: str | None = None, app: str = "frostline", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql.") and (key == "spark.sql.session.timeZone" or not spark.conf.get(key, None)):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the context, then from ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh folder of its own, since a
    machine-local folder is invisible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that cut lineage or stage "
                "intermediate tables need a folder shared by the whole cluster"
            )
        configured = tempfile.mkdtemp(prefix="frostline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


# Target size of one range partition (and of one written file) in bytes.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partitions_to_write(df) -> int:
    """How many partitions ``df`` needs so that each writes about the target size.

    Its rows are counted, at the width of their types, so an extract of a large table gets few files.
    """
    width = df._jdf.schema().defaultSize()
    target = int(df.sparkSession.conf.get("frostline.targetPartitionBytes", str(TARGET_PARTITION_BYTES)))
    return max(1, -(-df.count() * width // target))


# Plan leaves whose size is known before they run: file scans and number ranges.
SIZED_LEAVES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2Relation", "DataSourceV2ScanRelation", "Range")


def partitions_for(df, target_bytes: int | None = None) -> int:
    """How many partitions ``df`` needs so that each holds about ``target_bytes``.

    Sized from the bytes of the files that the plan reads, so the count grows with the input; it is never below
    the session's shuffle partitions. A checkpoint counts with the partitions it was written in. For other
    inputs no size is known before they run: that is an error, and the caller has to say how
    many partitions it wants.
    """
    spark = df.sparkSession
    target = target_bytes or int(spark.conf.get("frostline.targetPartitionBytes", str(TARGET_PARTITION_BYTES)))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = count = 0
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        kind = leaf.getClass().getSimpleName()
        if kind in SIZED_LEAVES:
            size += int(str(leaf.stats().sizeInBytes()))
        elif kind == "LogicalRDD":
            count += leaf.rdd().getNumPartitions()
        elif kind != "LocalRelation":
            raise ValueError(f"the size of {kind} is not known before it runs; give the number of partitions")
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), count, -(-size // target))
