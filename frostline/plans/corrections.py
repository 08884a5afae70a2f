"""Corrections to the stored tables: deliveries that were never billed, and facilities that were entered twice.

Each reads the tables stored under its root, or the given ones while there are none, and commits all that it changes
in one version. Another run finds nothing left to correct and commits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import terms as T
from frostline.operators.sequence import assign_sequence
from frostline.plans import store
from frostline.session import checkpoint_root
from frostline.sources.schema import TABLES
from frostline.sources.tables import Tables

# What makes two facilities the same.
ADDRESS = ("address_line", "city", "province_state", "country", "postal_code")


class TablesMovedError(RuntimeError):
    """The corrected tables were changed by another writer in the meantime."""


def _stored(spark: SparkSession, before: dict, t: Tables, name: str) -> DataFrame:
    return store.read_store_table(spark, {"tables": before}, name) if name in before else t.get(name)


def _commit(spark: SparkSession, root: str, before: dict, frames: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> None:
    """Commit ``frames`` as whole tables, or, for those in ``keep``, beside what is stored."""
    written = store.write_frames(root, frames)

    def swap(tables: dict) -> dict:
        if any(tables.get(name) != before.get(name) for name in written):
            raise TablesMovedError(", ".join(written))
        return tables | {name: (before.get(name, []) if name in keep else []) + paths for name, paths in written.items()}

    store.commit(spark, root, swap)


def issue_missing_invoices(spark: SparkSession, root: str, t: Tables, as_of=T.AS_OF) -> DataFrame:
    """Bill every delivered shipment without an invoice; returns the new invoices.

    Invoices are dated one day after delivery, due 31 days later, and numbered on from the greatest stored id in
    the order of shipments. A shipment with negative revenue gets none.
    """
    before = (store.current_manifest(spark, root) or {"tables": {}})["tables"]
    invoices = _stored(spark, before, t, "invoices")
    due = t.shipments.where(T.delivered() & (F.col("agreed_revenue") >= 0)).select("shipment_id", "actual_delivery_at", "agreed_revenue")
    unbilled = due.join(invoices.select("shipment_id"), "shipment_id", "left_anti")
    last = invoices.agg(F.max("invoice_id")).first()[0] or 0
    dated = F.date_add(T.utc_date("actual_delivery_at"), 1)
    rows = assign_sequence(unbilled, ["shipment_id"], start=last + 1, name="invoice_id").withColumns({
        "invoice_number": F.format_string("INV-%07d", "invoice_id"),
        "invoice_date": dated,
        "due_date": F.date_add(dated, 31),
        "amount": F.col("agreed_revenue"),
        "payment_status": F.when(F.date_add(dated, 31) < F.lit(T.as_date(as_of)), "OVERDUE").otherwise("PENDING"),
        "paid_at": F.lit(None).cast("timestamp"),
        "created_at": T.midnight_lit(as_of),
    })
    issued = rows.select(*TABLES["invoices"].column_names).checkpoint()
    if "invoices" not in before:
        _commit(spark, root, before, {"invoices": invoices.unionByName(issued)})
    elif not issued.isEmpty():
        _commit(spark, root, before, {"invoices": issued}, keep=("invoices",))
    return issued.drop("paid_at", "created_at")


def _plain(text: str) -> Column:
    """``text`` without regard to case and to outer and repeated spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, " +", " "))), F.lit(""))


def unify_locations(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    """Keep the first of the facilities with one address, and point shipments to it.

    Returns one row per removed facility: location_id, kept_location_id, and how many shipments had it as their
    origin and as their destination. A facility without a full address matches none.
    """
    checkpoint_root(spark)
    before = (store.current_manifest(spark, root) or {"tables": {}})["tables"]
    locations, shipments = (_stored(spark, before, t, name) for name in ("locations", "shipments"))
    addressed = locations.select("location_id", *(_plain(c).alias(c) for c in ADDRESS)).dropna()
    first = addressed.groupBy(*ADDRESS).agg(F.min("location_id").alias("kept_location_id"))
    removed = addressed.join(first, list(ADDRESS)).where("location_id != kept_location_id").select("location_id", "kept_location_id").checkpoint()
    found, pointed = removed, shipments
    for role in ("origin", "destination"):
        column = f"{role}_location_id"
        used = shipments.groupBy(F.col(column).alias("location_id")).agg(F.count(F.lit(1)).alias(f"{role}_shipments"))
        found = found.join(used, "location_id", "left").fillna(0, f"{role}_shipments")
        kept = removed.select(F.col("location_id").alias(column), F.col("kept_location_id").alias("_kept"))
        pointed = pointed.join(kept, column, "left").withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    found = found.checkpoint()
    if "locations" not in before or not removed.isEmpty():
        left = locations.join(removed, "location_id", "left_anti")
        _commit(spark, root, before, {"locations": left.select(*locations.columns), "shipments": pointed.select(*shipments.columns)})
    return found
