"""Loading raw tables row by row: what keeps the schema's rules is stored, the rest is set aside with a reason.

A row is set aside for the first of these that applies: ``invalid`` (a value doesn't fit its type or length, is
missing, or breaks a check), ``duplicate`` (a valid row with precedence has the same value of a unique key) and
``orphan`` (a customer, location or shipment that it names is missing or set aside). Parents are judged before their
children, so a customer that is set aside takes along its shipments and all that belongs to them. A missing driver or
vehicle only clears the reference.

Accepted rows and rows set aside, the latter as they came, are committed in one version of the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import integrity
from frostline.plans import store
from frostline.session import scratch_path
from frostline.sources.schema import DEFAULT_SOURCE_SYSTEM, TABLES, Table
from frostline.sources.tables import Tables

INVALID, DUPLICATE, ORPHAN = "invalid", "duplicate", "orphan"
# A store's name for the rows of a table that were set aside.
ASIDE = "quarantined_{}"
# Tables whose newest row wins a shared key, since re-issued documents replace earlier ones.
NEWEST_WINS = ("invoices",)
# Findings with up to so many rows (of one or two numbers) are sent to every executor instead of shuffling the table.
BROADCAST_ROWS = 2_000_000


def _any(rules: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [rule.isNotNull() for rule in rules], F.lit(False))


def _with_source(raw: DataFrame, table: Table) -> DataFrame:
    """``raw`` with the default source system where a shipment has none."""
    if table.name != "shipments":
        return raw
    given = F.col("source_system") if "source_system" in raw.columns else F.lit(None)
    return raw.withColumn("source_system", F.coalesce(given, F.lit(DEFAULT_SOURCE_SYSTEM)))


def _with_reason(rows: DataFrame, table: Table) -> DataFrame:
    """``rows`` with ``_reason`` invalid or NULL, and a hash of their ``_content``."""
    misfit = _any(integrity.type_rules(rows, table))
    invalid = misfit | _any(integrity.not_null_rules(rows, table)) | _any(integrity.check_rules(rows, table))
    return rows.withColumns({"_content": F.xxhash64(*rows.columns), "_reason": F.when(invalid, INVALID)})


class _Findings:
    """Intermediate findings about rows, each written once to a folder of their own."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.written = spark, scratch_path(spark, "judged"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}.parquet"
        store.write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def lookup(self, df: DataFrame) -> DataFrame:
        """``df`` to be joined to whole rows: if it is short, they stay where they are."""
        kept = self.keep(df)
        return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def _beaten(rows: DataFrame, table: Table, findings: _Findings) -> DataFrame:
    """Key and ``_content`` of the valid rows that share a unique key with a valid row that has precedence.

    Hashes of the keys tell which rows can share one; only those are compared.
    """
    valid = rows.where("_reason IS NULL")
    hashes = [
        F.when(reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in parts]), F.xxhash64(F.lit(n), *parts))
        for n, (_, parts) in enumerate(table.unique)
    ]
    columns = dict.fromkeys([table.key, *(p for _, parts in table.unique for p in parts)])
    held = valid.select(*columns, "_content", F.explode(F.array_compact(F.array(*hashes))).alias("_hash"))
    # repeats of a row have its content, so they share nothing with each other
    shared = held.groupBy("_hash").agg(F.min("_content").alias("a"), F.max("_content").alias("b")).where("a <> b").select("_hash")
    rivals = findings.keep(held.join(findings.lookup(shared), "_hash", "left_semi").drop("_hash").distinct())
    # rows that differ but share an id are told apart by their content
    age = F.col(table.key).cast("bigint")
    rivals = rivals.withColumn("_rank", F.struct((-age if table.name in NEWEST_WINS else age).alias("age"), F.col("_content").alias("content")))
    beaten = []
    for _, parts in table.unique:
        first = rivals.groupBy(*parts).agg(F.min("_rank").alias("_first"))
        losers = rivals.join(first, list(parts)).where("_rank > _first")
        beaten.append(losers.select(F.col(table.key).alias("_beaten"), F.col("_content").alias("_beaten_content")))
    return reduce(DataFrame.union, beaten).distinct()


def _judged(raw: DataFrame, table: Table, accepted: dict[str, DataFrame], findings: _Findings) -> DataFrame:
    """Different rows of ``raw`` with ``_reason`` (NULL: accepted) and ``_cleared``, the references to clear.

    What is wrong with rows is found from their keys alone, so that whole rows are shuffled once, to drop repeats.
    """
    rows = _with_source(raw, table)
    beaten = findings.lookup(_beaten(_with_reason(rows, table), table, findings))
    rows = _with_reason(rows.distinct(), table)
    rows = rows.join(beaten, (F.col(table.key) == F.col("_beaten")) & (F.col("_content") == F.col("_beaten_content")), "left")
    orphan, cleared = F.lit(False), []
    for n, fk in enumerate(table.foreign_keys):
        parents = accepted[fk.parent].select(F.col(TABLES[fk.parent].key).alias("_parent"))
        named = raw.select(F.col(fk.column).alias(f"_missing{n}")).dropna().distinct()
        absent = findings.lookup(named.join(parents, F.col(f"_missing{n}") == F.col("_parent"), "left_anti"))
        rows = rows.join(absent, F.col(fk.column) == F.col(f"_missing{n}"), "left")
        missing = F.col(f"_missing{n}").isNotNull()
        if fk.on_delete == "set_null":
            cleared.append(F.when(missing, fk.column))
        else:
            orphan = orphan | missing
    reason = F.coalesce("_reason", F.when(F.col("_beaten").isNotNull(), DUPLICATE), F.when(orphan, ORPHAN))
    rows = rows.withColumns({"_reason": reason, "_cleared": F.array_compact(F.array(*cleared).cast("array<string>"))})
    return rows.drop("_content", "_beaten", "_beaten_content", *(f"_missing{n}" for n in range(len(table.foreign_keys))))


def judge(spark: SparkSession, raw: Tables) -> dict[str, DataFrame]:
    """Every table's different rows with ``_reason`` (NULL: accepted) and ``_cleared``, the references to clear.

    Each table is written once, after its parents, so nothing is judged twice.
    """
    findings, judged, accepted = _Findings(spark), {}, {}
    for name, df in raw.items():
        judged[name] = findings.keep(_judged(df, TABLES[name], accepted, findings))
        accepted[name] = judged[name].where("_reason IS NULL")
    return judged


def load(spark: SparkSession, root: str, raw: Tables) -> dict:
    """Store ``raw`` as a new version under ``root``, with the rows set aside beside it; returns the manifest."""
    frames = {}
    for name, rows in judge(spark, raw).items():
        references = [fk.column for fk in TABLES[name].foreign_keys if fk.on_delete == "set_null"]
        kept = rows.where("_reason IS NULL").withColumns(
            {c: F.when(~F.array_contains("_cleared", c), F.col(c)) for c in references}
        )
        frames[name] = integrity.conform(kept, TABLES[name])
        aside = rows.where("_reason IS NOT NULL").withColumnRenamed("_reason", "reason")
        frames[ASIDE.format(name)] = aside.select(*dict.fromkeys([*raw.get(name).columns, *aside.drop("_cleared").columns]))
    return store.publish_version(spark, root, frames)


def report(spark: SparkSession, manifest: dict) -> DataFrame:
    """One row per row set aside in a version: table_name, row_key, reason."""
    parts = [
        spark.read.parquet(*manifest["tables"][ASIDE.format(name)]).select(
            F.lit(name).alias("table_name"), F.col(table.key).cast("string").alias("row_key"), "reason"
        )
        for name, table in TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)
