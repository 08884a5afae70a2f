"""Merging a feed of new and changed rows into a stored table, newest change first.

Every stored row remembers which change it came from, in two columns beside the declared ones, which readers under
the declared schema don't see. So a change that arrives late or again never overwrites a newer one, and any order
and batching of a feed gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from frostline.plans import keyed_tables
from frostline.session import checkpoint_root
from frostline.sources.schema import TABLES

# When a stored row changed last, and which of several changes at that time it holds.
CHANGED_AT, CHANGE_ID = "_changed_at", "_change_id"


def _with_origin(name: str) -> StructType:
    columns = StructType([f for f in TABLES[name].schema().fields])
    return columns.add(CHANGED_AT, TimestampType()).add(CHANGE_ID, LongType())


def start_table(spark: SparkSession, root: str, name: str, rows: DataFrame) -> None:
    """Store ``rows`` as table ``name``, older than any change."""
    unchanged = rows.withColumns({CHANGED_AT: F.lit(None).cast("timestamp"), CHANGE_ID: F.lit(None).cast("bigint")})
    keyed_tables.upsert(spark, root, {name: keyed_tables.Change(TABLES[name].key, unchanged)})


def merge_changes(spark: SparkSession, root: str, name: str, feed: DataFrame, time: str = "change_time") -> DataFrame:
    """Merge ``feed``, full rows of table ``name`` with the ``time`` of their change, into the table stored under ``root``.

    Returns one row per key of the feed: the row as now stored, ``action`` (inserted or updated) and ``change_count``,
    its different change times. Of different rows with one key and time, always the same one wins. Feed
    rows without a key or a time are ignored.
    """
    checkpoint_root(spark)
    key, columns = TABLES[name].key, TABLES[name].column_names
    row = F.struct(*columns)
    # repeats are combined before the shuffle, and again per change time
    changes = feed.dropna(subset=[key, time]).groupBy(key, time).agg(F.max(F.struct(F.xxhash64(*columns).alias("id"), row.alias("row"))).alias("change"))
    newest = changes.groupBy(key).agg(F.count(F.lit(1)).alias("change_count"), F.max(F.struct(F.col(time).alias("at"), "change")).alias("newest"))
    stored = keyed_tables.read(spark, root, name, _with_origin(name))
    stored = stored.select(key, row.alias("_row"), F.col(CHANGED_AT).alias("_at"), F.col(CHANGE_ID).alias("_id"))
    at, change_id = F.col("newest.at"), F.col("newest.change.id")
    newer = F.col("_at").isNull() | (at > F.col("_at")) | ((at == F.col("_at")) & (change_id > F.col("_id")))
    judged = newest.join(stored, key, "left").select(
        F.when(newer, F.col("newest.change.row")).otherwise(F.col("_row")).alias("row"),
        F.when(F.col("_row").isNull(), "inserted").otherwise("updated").alias("action"),
        "change_count",
        newer.alias("newer"),
        at.alias(CHANGED_AT),
        change_id.alias(CHANGE_ID),
    ).checkpoint()
    applied = judged.where("newer").select("row.*", CHANGED_AT, CHANGE_ID)
    if not applied.isEmpty():
        keyed_tables.upsert(spark, root, {name: keyed_tables.Change(key, applied)})
    return judged.select("row.*", "action", "change_count")
