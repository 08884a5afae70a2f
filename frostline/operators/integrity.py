"""Set-based integrity rules: the schema's constraints as distributed jobs.

Parquet stores do not enforce keys, checks or references, so each rule is a
job that returns its violations as ``table_name, constraint_name, row_key``,
where ``row_key`` is the offending row's identity (first column) as text.
Every stored row counts, exact repeats included.

* not-null and row checks need only the row itself: one pass per table,
  building an array of the violated rule names and exploding it;
* unique keys count rows per key value with partial aggregation (so a key
  held by a third of the table costs one row per partition in the shuffle)
  and then semi-join the offending rows back;
* foreign keys reduce the child to its distinct key values first, anti-join
  those with the parent's ids, and semi-join the (usually tiny) orphan set back.

The delete helpers implement the declared delete actions (restrict, set null,
cascade) on whole tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from frostline.functions import terms as T
from frostline.session import checkpoint_root
from frostline.sources.schema import TABLES, Table
from frostline.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "constraint_name", "row_key"]


def _empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, constraint_name string, row_key string")


def _union(frames: list[DataFrame], spark=None) -> DataFrame:
    frames = [f for f in frames if f is not None]
    if not frames:
        return _empty_violations(spark)
    return reduce(DataFrame.unionByName, frames)


def _column_or_null(df: DataFrame, name: str, dtype=None) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype) if dtype is not None else F.lit(None)


def _row_key(df: DataFrame, table: Table) -> Column:
    return _column_or_null(df, table.key).cast("string").alias("row_key")


def _explode_rules(df: DataFrame, table: Table, rules: list[Column]) -> DataFrame | None:
    """One row per (row, violated rule) from an array of nullable rule names."""
    if not rules:
        return None
    names = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.explode(names).alias("constraint_name"),
        _row_key(df, table),
    ).select(*VIOLATION_COLUMNS)


# --- not null and row checks ---------------------------------------------

def not_null_rules(df: DataFrame, table: Table) -> list[Column]:
    """Per required column: its rule's name where it is NULL; a missing column is NULL on every row."""
    return [
        F.when(_column_or_null(df, c.name).isNull(), F.lit(f"{table.name}_{c.name}_not_null"))
        for c in table.columns
        if c.required
    ]


def check_rules(df: DataFrame, table: Table) -> list[Column]:
    """Per check: its name where its condition is FALSE (NULL passes)."""
    present = set(df.columns)
    return [
        F.when(~F.coalesce(check.column(), F.lit(True)), F.lit(check.name))
        for check in table.checks
        if set(check.columns) <= present
    ]


def not_null_violations(df: DataFrame, table: Table) -> DataFrame | None:
    return _explode_rules(df, table, not_null_rules(df, table))


def check_violations(df: DataFrame, table: Table) -> DataFrame | None:
    return _explode_rules(df, table, check_rules(df, table))


def validate_not_null(t: Tables) -> DataFrame:
    return _union([not_null_violations(df, TABLES[name]) for name, df in t.items()], t.shipments.sparkSession)


def validate_checks(t: Tables) -> DataFrame:
    return _union([check_violations(df, TABLES[name]) for name, df in t.items()], t.shipments.sparkSession)


# --- unique keys ----------------------------------------------------------

def unique_violations(df: DataFrame, table: Table, stored: DataFrame | None = None) -> DataFrame | None:
    """Rows of ``df`` whose key value is held by another row (of ``df`` or ``stored``).

    A key with any NULL part never collides. With ``stored``, keys are
    counted over both sets but only rows of ``df`` are reported.
    """
    frames = []
    for name, parts in table.unique:
        if not set(parts) <= set(df.columns):
            continue
        complete = reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in parts])
        keyed = df.where(complete)
        keys = keyed.select(*parts)
        if stored is not None and set(parts) <= set(stored.columns):
            # a small batch shuffles only the stored keys that it could collide with
            held = stored.where(complete).select(*parts).join(keys.distinct(), list(parts), "left_semi")
            keys = keys.unionByName(held)
        shared = keys.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*parts)
        hits = keyed.join(shared, list(parts), "left_semi")
        frames.append(
            hits.select(F.lit(table.name).alias("table_name"), F.lit(name).alias("constraint_name"), _row_key(hits, table))
        )
    return _union(frames, df.sparkSession) if frames else None


def validate_unique(t: Tables) -> DataFrame:
    return _union([unique_violations(df, TABLES[name]) for name, df in t.items()], t.shipments.sparkSession)


# --- foreign keys ---------------------------------------------------------

def foreign_key_violations(df: DataFrame, table: Table, parents: dict[str, DataFrame]) -> DataFrame | None:
    """Child rows whose non-null reference matches no parent id.

    The rows are read once and looked up in the id set of each parent. Ids of a parent that is itself a child, such as
    shipments, are hashed: the rows then needn't be sorted, however many name one parent.
    """
    checked = [fk for fk in table.foreign_keys if fk.column in df.columns and fk.parent in parents]
    rows = df.select(*{c: None for c in (table.key, *(fk.column for fk in checked)) if c in df.columns})
    rules = []
    for n, fk in enumerate(checked):
        ids = parents[fk.parent].select(F.col(TABLES[fk.parent].key).alias(f"_id{n}")).distinct()
        if TABLES[fk.parent].foreign_keys:
            ids = ids.hint("shuffle_hash")
        rows = rows.join(ids, F.col(fk.column) == F.col(f"_id{n}"), "left")
        rules.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_id{n}").isNull(), F.lit(fk.name)))
    return _explode_rules(rows, table, rules)


def validate_foreign_keys(t: Tables) -> DataFrame:
    parents = dict(t.items())
    return _union(
        [foreign_key_violations(df, TABLES[name], parents) for name, df in t.items()], t.shipments.sparkSession
    )


def validate_all(t: Tables) -> DataFrame:
    """Every not-null, check, unique and foreign-key violation across the eight tables."""
    return (
        validate_not_null(t)
        .unionByName(validate_checks(t))
        .unionByName(validate_unique(t))
        .unionByName(validate_foreign_keys(t))
    )


# --- types, lengths and defaults ------------------------------------------

def type_rules(df: DataFrame, table: Table) -> list[Column]:
    """Per column that a value may not fit: its name and the problem, where there is one.

    Problems: ``too_long`` (more characters than the limit, spaces counted),
    ``overflow`` (a number that does not fit after rounding to the declared
    scale) and ``not_castable`` (a value of another kind).
    """
    rules = []
    for c in table.columns:
        if c.name not in df.columns:
            continue
        src = F.col(c.name)
        if c.max_length is not None:
            text = src.cast("string")
            rules.append(F.when(F.char_length(text) > c.max_length, F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("problem"))))
        if isinstance(c.dtype, StringType):
            continue
        target = src.try_cast(c.dtype)
        failed = src.isNotNull() & target.isNull()
        if isinstance(c.dtype, (DecimalType, IntegralType)):
            as_number = src.try_cast(DecimalType(38, 10)).isNotNull() | src.try_cast("double").isNotNull()
            problem = F.when(as_number, F.lit("overflow")).otherwise(F.lit("not_castable"))
        else:
            problem = F.lit("not_castable")
        rules.append(F.when(failed, F.struct(F.lit(c.name).alias("column_name"), problem.alias("problem"))))
    return rules


def conform_problems(df: DataFrame, table: Table) -> DataFrame | None:
    """Values that do not fit their declared type or length."""
    rules = type_rules(df, table)
    if not rules:
        return None
    found = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return df.select(F.lit(table.name).alias("table_name"), _row_key(df, table), F.explode(found).alias("p")).select(
        "table_name", F.col("p.column_name").alias("column_name"), "row_key", F.col("p.problem").alias("problem")
    )


def conform_types(t: Tables) -> DataFrame:
    """Type and length problems across the eight tables as stored."""
    frames = [conform_problems(df, TABLES[name]) for name, df in t.items()]
    frames = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, frames)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """The declared columns, in declared order, cast to their declared types.

    Decimals round half away from zero to their scale. Values that cannot be
    represented become NULL here, and are the ones :func:`conform_problems`
    reports, so nothing is changed silently.
    """
    return df.select(
        *[
            (F.col(c.name).try_cast(c.dtype) if c.name in df.columns else F.lit(None).cast(c.dtype)).alias(
                c.name, metadata={"comment": c.description}
            )
            for c in table.columns
        ]
    )


def _default_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def defaulted_columns(table: Table) -> dict:
    out = dict(table.defaults)
    out["created_at"] = None
    return out


def apply_defaults(df: DataFrame, table: Table, now: dt.datetime) -> DataFrame:
    """Add omitted defaulted columns; present columns keep every value, NULLs included."""
    out = df
    for name, value in defaulted_columns(table).items():
        if name in out.columns:
            continue
        dtype = table.col(name).dtype
        literal = T.instant_lit(now) if name == "created_at" else F.lit(value).cast(dtype)
        out = out.withColumn(name, literal)
    return out


def default_fill_report(frames: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Per table and defaulted column: the default as text and how many rows received it."""
    now_text = T.as_instant(now).isoformat()
    parts = []
    for name, df in frames.items():
        table = TABLES[name]
        entries = []
        for column, value in defaulted_columns(table).items():
            text = now_text if column == "created_at" else _default_text(value)
            filled = F.col("_rows") if column not in df.columns else F.lit(0).cast("bigint")
            entries.append(
                F.struct(F.lit(column).alias("column_name"), F.lit(text).alias("default_value"), filled.alias("rows_filled"))
            )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))
        )
    return reduce(DataFrame.unionByName, parts)


# --- delete actions -------------------------------------------------------

def _ids(df: DataFrame, name: str = "_id") -> DataFrame:
    col = df.columns[0]
    return df.select(F.col(col).cast("bigint").alias(name)).where(F.col(name).isNotNull()).distinct()


def delete_restrict(t: Tables, parent: str = "customers", ids: DataFrame | None = None) -> DataFrame:
    """Child rows that block deleting ``ids`` from ``parent`` under RESTRICT keys.

    Output: parent_key, child_table, constraint_name, child_key. The delete
    may proceed only when this is empty.
    """
    if ids is None:
        if parent not in ("customers", "drivers", "vehicles"):
            raise ValueError(f"ids are required to delete from {parent}")
        ids = t.get(parent).where(F.col("active") == F.lit(False)).select(TABLES[parent].key)
    targets = _ids(ids)
    frames = []
    for child_name, child in t.items():
        child_table = TABLES[child_name]
        for fk in child_table.foreign_keys:
            if fk.parent != parent or fk.on_delete != "restrict":
                continue
            hits = child.join(targets, child[fk.column] == targets["_id"], "inner")
            frames.append(
                hits.select(
                    F.col("_id").alias("parent_key"),
                    F.lit(child_name).alias("child_table"),
                    F.lit(fk.name).alias("constraint_name"),
                    F.col(child_table.key).alias("child_key"),
                )
            )
    if not frames:
        return t.shipments.sparkSession.createDataFrame(
            [], "parent_key bigint, child_table string, constraint_name string, child_key bigint"
        )
    return reduce(DataFrame.unionByName, frames)


def remove_rows(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    targets = _ids(ids)
    return df.join(targets, df[column] == targets["_id"], "left_anti")


def delete_set_null(
    t: Tables, table: str = "drivers", ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete drivers or vehicles and clear shipment references to them.

    Returns (cleared, new_dimension, new_shipments): ``cleared`` has one row
    per shipment whose reference was set to NULL (shipment_id, previous_id).
    """
    column = {"drivers": "driver_id", "vehicles": "vehicle_id"}[table]
    if ids is None:
        ids = t.get(table).where(F.col("active") == F.lit(False)).select(TABLES[table].key)
    targets = _ids(ids).withColumn("_deleted", F.lit(True))
    dim = remove_rows(t.get(table), TABLES[table].key, ids)
    marked = t.shipments.join(targets, t.shipments[column] == targets["_id"], "left")
    cleared = marked.where(F.col("_deleted")).select("shipment_id", F.col(column).alias("previous_id"))
    shipments = marked.withColumn(column, F.when(F.col("_deleted"), F.lit(None).cast("bigint")).otherwise(F.col(column)))
    shipments = shipments.select(*t.shipments.columns)
    return cleared, dim, shipments


CASCADE_TABLES = ("shipments", "shipment_status_history", "temperature_readings")


def cancelled_shipment_ids(t: Tables) -> DataFrame:
    """Shipments whose latest event is exactly CANCELLED."""
    latest = T.latest_events(t.shipment_status_history).where(F.col("status") == "CANCELLED").select("shipment_id")
    return latest.join(t.shipments.select("shipment_id"), "shipment_id", "left_semi")


def cascade_blocked(t: Tables, ids: DataFrame) -> bool:
    """Whether any invoice names one of ``ids`` (which refuses the whole delete)."""
    targets = _ids(ids)
    return not t.invoices.join(targets, t.invoices["shipment_id"] == targets["_id"], "left_semi").isEmpty()


def delete_cascade_counts(t: Tables, ids: DataFrame, refused: bool) -> DataFrame:
    """Per cascaded table: rows removed (0 when refused), rows remaining, refused."""
    targets = _ids(ids).withColumn("_hit", F.lit(True))
    parts = []
    for name in CASCADE_TABLES:
        df = t.get(name).select("shipment_id")
        counted = df.join(targets, df["shipment_id"] == targets["_id"], "left").agg(
            F.count(F.lit(1)).alias("_rows"), F.count("_hit").alias("_hits")
        )
        removed = F.lit(0).cast("bigint") if refused else F.col("_hits")
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                removed.alias("rows_removed"),
                (F.col("_rows") - removed).alias("rows_remaining"),
                F.lit(refused).alias("refused"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def delete_cascade(t: Tables, ids: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame] | None]:
    """Delete shipments with their events and readings unless an invoice blocks it.

    Returns (counts, remaining tables or None when refused).
    """
    if ids is None:
        ids = cancelled_shipment_ids(t)
    # the ids are used for every table and may be costly to find
    checkpoint_root(ids.sparkSession)
    ids = ids.checkpoint()
    refused = cascade_blocked(t, ids)
    counts = delete_cascade_counts(t, ids, refused)
    if refused:
        return counts, None
    return counts, {name: remove_rows(t.get(name), "shipment_id", ids) for name in CASCADE_TABLES}
