"""Access layouts: tables and extracts laid out for the four worklist lookups.

A database would add a covering or partial index; here each lookup gets a
Parquet copy whose rows are range-partitioned and sorted on the lookup's key,
so per-file and per-row-group min/max statistics let a filtered scan skip
everything outside the requested range, and a latest-status lookup finds a
shipment's newest event first.

Range partitioning uses the full sort key, not just its first column, so a
single shipment or customer with a huge share of the rows is split across
several consecutive files instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import terms as T
from frostline.operators.views import OUTSTANDING_STATUSES
from frostline.session import partitions_to_write
from frostline.sources.tables import Tables

# Sort orders of the four layouts, as (column, descending) pairs.
HISTORY_ORDER = (("shipment_id", False), ("status_time", True), ("status_id", True))
OPEN_SHIPMENT_ORDER = (("scheduled_delivery_at", False), ("shipment_id", False))
OUTSTANDING_ORDER = (("due_date", False), ("shipment_id", False))
DELIVERY_ORDER = (("customer_id", False), ("actual_delivery_at", False))


def _order(spec) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in spec]


def sorted_layout(df: DataFrame, order, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order`` ((column, descending) pairs)."""
    keys = _order(order)
    return df.repartitionByRange(partitions or partitions_to_write(df), *keys).sortWithinPartitions(*keys)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def status_history_layout(t: Tables) -> DataFrame:
    h = t.shipment_status_history
    return sorted_layout(h.select("status_id", "shipment_id", "status", "status_time", "notes", "created_at"), HISTORY_ORDER)


def open_shipments_extract(t: Tables) -> DataFrame:
    s = t.shipments.where(F.col("actual_delivery_at").isNull())
    return sorted_layout(s.select("shipment_id", "reference_number", "customer_id", "scheduled_delivery_at"), OPEN_SHIPMENT_ORDER)


def outstanding_invoices_extract(t: Tables) -> DataFrame:
    i = t.invoices.where(F.col("payment_status").isin(*OUTSTANDING_STATUSES))
    return sorted_layout(i.select("invoice_id", "shipment_id", "due_date", "amount", "payment_status"), OUTSTANDING_ORDER)


def customer_deliveries_extract(t: Tables) -> DataFrame:
    s = t.shipments.where(T.delivered())
    return sorted_layout(
        s.select("shipment_id", "customer_id", "actual_delivery_at", "agreed_revenue", "estimated_cost"), DELIVERY_ORDER
    )


LAYOUTS = {
    "layout_status_history": status_history_layout,
    "layout_open_shipments": open_shipments_extract,
    "layout_outstanding_invoices": outstanding_invoices_extract,
    "layout_customer_deliveries": customer_deliveries_extract,
}


def write_layout(t: Tables, name: str, path: str) -> DataFrame:
    """Write layout ``name`` to ``path`` and return it read back."""
    _write(LAYOUTS[name](t), path)
    return t.shipments.sparkSession.read.parquet(path)


def write_all_layouts(t: Tables, root: str) -> dict[str, str]:
    paths = {}
    for name in LAYOUTS:
        path = f"{root.rstrip('/')}/{name}.parquet"
        _write(LAYOUTS[name](t), path)
        paths[name] = path
    return paths


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
