"""Reading the eight tables under their declared schemas.

Tables are read with the declared ``StructType`` (never inferred), and each
column carries its description as field metadata. A declared column missing
from the files reads as NULL, which the not-null validator then reports and
the migration step backfills.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from frostline.sources.schema import TABLE_NAMES, TABLES


@dataclass(frozen=True)
class Tables:
    """One consistent read of the eight tables."""

    customers: DataFrame
    locations: DataFrame
    drivers: DataFrame
    vehicles: DataFrame
    shipments: DataFrame
    shipment_status_history: DataFrame
    temperature_readings: DataFrame
    invoices: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    @property
    def descriptions(self) -> dict[str, str]:
        """What each table holds; the columns carry theirs in their metadata."""
        return {name: TABLES[name].description for name, _ in self.items()}

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        current = dict(self.items())
        current.update(frames)
        return Tables(**current)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: ``name.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under its declared schema, with column descriptions."""
    return spark.read.schema(TABLES[name].schema()).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with the types stored in its files (for conformance checks).

    Its columns are those of all its files; a file without one reads as NULL there.
    """
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Read all eight tables under ``root`` under their declared schemas."""
    return Tables(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


class StoredTypeError(TypeError):
    """A table is stored with a type that can't be read as the declared one."""


def check_stored_types(spark: SparkSession, root: str) -> None:
    """Fail unless every stored column can be read as its declared type without changing a value."""
    problems = []
    for name, table in TABLES.items():
        stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema}
        problems += [
            f"{name}.{c.name} is stored as {stored[c.name].simpleString()}, not {c.dtype.simpleString()}"
            for c in table.columns
            if c.name in stored and not _readable(stored[c.name], c.dtype)
        ]
    if problems:
        raise StoredTypeError("; ".join(problems))


def _readable(stored: DataType, declared: DataType) -> bool:
    whole = (ByteType, ShortType, IntegerType, LongType)
    if isinstance(stored, whole) and isinstance(declared, whole):
        return whole.index(type(stored)) <= whole.index(type(declared))
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return stored == declared or (isinstance(stored, TimestampNTZType) and isinstance(declared, TimestampType))


def load_raw_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_raw(spark, root, name) for name in TABLE_NAMES})
