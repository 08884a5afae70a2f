"""Reporting views and operational worklists.

The three views (current status, customer delivery performance, invoice
aging) are lazy DataFrames that reflect the tables at read time. The four
worklists are small lookups — latest-status count, oldest open shipments,
oldest outstanding invoices, one customer's deliveries — whose filters reach
the Parquet scan as pushed predicates. Each worklist can also read a sorted
extract written by :mod:`frostline.plans.layouts`, where row-group statistics
let the scan skip most of the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.operators.reports import aging_bucket
from frostline.sources.tables import Tables

OUTSTANDING_STATUSES = ("PENDING", "OVERDUE")


def shipment_current_status(t: Tables) -> DataFrame:
    """Latest lifecycle event of every known shipment that has one."""
    latest = T.latest_events(t.shipment_status_history)
    return latest.join(t.shipments.select("shipment_id", "reference_number"), "shipment_id").select(
        "shipment_id",
        "reference_number",
        F.col("status").alias("current_status"),
        "status_time",
        "notes",
    )


def customer_delivery_performance(t: Tables) -> DataFrame:
    """Delivery counts, on-time rate and delivered revenue for every customer row."""
    per = t.shipments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_shipments"),
        T.count_where(T.delivered()).alias("_delivered"),
        T.count_where(T.late()).alias("_late"),
        T.count_where(T.on_time()).alias("_on_time"),
        T.sum_where(T.delivered(), F.col("agreed_revenue")).alias("_revenue"),
    )
    return t.customers.select("customer_id", "customer_name").join(per, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("_shipments"), F.lit(0)).cast("bigint").alias("shipment_count"),
        F.coalesce(F.col("_delivered"), F.lit(0)).cast("bigint").alias("delivered_count"),
        F.coalesce(F.col("_late"), F.lit(0)).cast("bigint").alias("late_count"),
        T.pct(F.col("_on_time"), F.col("_delivered")).alias("on_time_pct"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(DecimalType(22, 2)).alias("delivered_revenue"),
    )


def invoice_aging(t: Tables, as_of=T.AS_OF) -> DataFrame:
    """Every invoice with its aging bucket as of ``as_of``."""
    return t.invoices.select(
        "invoice_id",
        "invoice_number",
        "shipment_id",
        "amount",
        "payment_status",
        "due_date",
        F.lit(T.as_date(as_of)).alias("as_of_date"),
        aging_bucket(as_of).alias("aging_bucket"),
    )


def latest_status_count(t: Tables, layout: DataFrame | None = None) -> DataFrame:
    """How many latest events the history holds: one per distinct shipment id.

    Counting distinct ids needs only the id column, so the scan reads one
    column and the aggregation pre-combines before its shuffle.
    """
    history = layout if layout is not None else t.shipment_status_history
    return (
        history.select("shipment_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("latest_status_count"))
    )


def oldest_open_shipments(
    t: Tables | None, as_of=T.AS_OF, limit: int | None = 50, extract: DataFrame | None = None
) -> DataFrame:
    """Undelivered shipments (cancelled included) scheduled before as-of midnight, oldest first.

    ``extract`` is the open-shipments layout, which holds only undelivered rows.
    """
    if extract is not None:
        source = extract
    else:
        source = t.shipments.where(F.col("actual_delivery_at").isNull())
    out = (
        source.where(F.col("scheduled_delivery_at") < T.midnight_lit(as_of))
        .select("shipment_id", "reference_number", "customer_id", "scheduled_delivery_at")
        .orderBy("scheduled_delivery_at", "shipment_id")
    )
    return out if limit is None else out.limit(limit)


def oldest_outstanding_invoices(
    t: Tables | None,
    due_before=dt.date(2025, 4, 1),
    limit: int | None = 50,
    extract: DataFrame | None = None,
) -> DataFrame:
    """Pending or overdue invoices due strictly before ``due_before``, oldest first."""
    source = extract if extract is not None else t.invoices
    out = (
        source.where(
            F.col("payment_status").isin(*OUTSTANDING_STATUSES) & (F.col("due_date") < F.lit(T.as_date(due_before)))
        )
        .orderBy("due_date", "shipment_id", "invoice_id")
        .select("shipment_id", "due_date", "amount", "payment_status")
    )
    return out if limit is None else out.limit(limit)


def customer_delivery_slice(
    t: Tables | None,
    customer_id: int = 42,
    since=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
    extract: DataFrame | None = None,
) -> DataFrame:
    """One customer's deliveries at or after ``since``, in time order."""
    source = extract if extract is not None else t.shipments
    return (
        source.where((F.col("customer_id") == F.lit(customer_id)) & (F.col("actual_delivery_at") >= T.instant_lit(since)))
        .select("actual_delivery_at", "agreed_revenue", "estimated_cost")
        .orderBy("actual_delivery_at")
    )
