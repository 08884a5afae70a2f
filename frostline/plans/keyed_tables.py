"""Stored tables whose rows are added or replaced by key.

A table's rows lie in blocks of consecutive keys, one folder each. A change reads and writes only the blocks that hold
its keys; the next version of the store lists the new folders in place of the old ones, and all other blocks as
they were. Several tables can change in one version. A stopped run commits nothing, so readers keep the version before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.plans import store

# Keys in one block.
BLOCK_KEYS = 1_000_000
_BLOCK = "_key_block"


class StoreMovedError(RuntimeError):
    """Another writer changed the same blocks in the meantime."""


@dataclass(frozen=True)
class Change:
    """Rows that are added to a table, or replace those with their ``key``; each key occurs once."""

    key: str
    rows: DataFrame


def _block(key: str):
    return F.floor(F.col(key) / F.lit(BLOCK_KEYS)).alias(_BLOCK)


def _block_of(path: str) -> int:
    return int(path.rpartition("=")[2])


def read(spark: SparkSession, root: str, name: str, schema: StructType, manifest: dict | None = None) -> DataFrame:
    """The rows of table ``name`` in the current (or given) version; none if it isn't stored yet."""
    manifest = manifest or store.current_manifest(spark, root) or {"tables": {}}
    paths = manifest["tables"].get(name, [])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(spark: SparkSession, root: str, changes: dict[str, Change]) -> dict:
    """Apply ``changes`` (by table name) in one new version; returns its manifest.

    Changes are relative to the current version. If another writer commits to the same blocks first, nothing is
    committed and :class:`StoreMovedError` is raised, so that the caller can work out the changes again.
    """
    before = store.current_manifest(spark, root) or {"tables": {}}
    replaced, written = {}, {}
    for name, change in changes.items():
        rows = change.rows
        touched = {r[0] for r in rows.select(_block(change.key)).distinct().collect()}
        replaced[name] = [p for p in before["tables"].get(name, []) if _block_of(p) in touched]
        if replaced[name]:
            old = spark.read.schema(rows.schema).parquet(*replaced[name])
            rows = old.join(rows.select(change.key), change.key, "left_anti").select(*rows.columns).unionByName(rows)
        path = store.data_path(root, uuid.uuid4().hex, name)
        blocks = rows.withColumn(_BLOCK, _block(change.key)).repartition(_BLOCK)
        blocks.write.mode("errorifexists").option("compression", "zstd").partitionBy(_BLOCK).parquet(path)
        written[name] = [f"{path}/{_BLOCK}={block}" for block in sorted(touched)]

    def swap(tables: dict) -> dict:
        for name, paths in written.items():
            now, blocks = tables.get(name, []), {_block_of(p) for p in paths}
            if [p for p in now if _block_of(p) in blocks] != replaced[name]:
                raise StoreMovedError(f"{name} was changed by another writer")
            tables[name] = sorted({*now} - {*replaced[name]} | {*paths}, key=_block_of)
        return tables

    return store.commit(spark, root, swap)
