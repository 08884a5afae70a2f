"""Shipments, events, readings and invoices published by the customer they belong to.

Every published row carries its ``customer_id``. The tables are sorted by it, so a reader who selects one customer
opens only the files, and in them the row groups, that hold its rows. A customer with a large share of a table
fills several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import store
from frostline.plans.layouts import sorted_layout
from frostline.session import partitions_to_write
from frostline.sources.schema import TABLES
from frostline.sources.tables import Tables

#: The published tables, and what their rows are counted as.
PUBLISHED = {
    "shipments": "shipment_count",
    "shipment_status_history": "event_count",
    "temperature_readings": "reading_count",
    "invoices": "invoice_count",
}


def owned_tables(t: Tables) -> dict[str, DataFrame]:
    """The rows of the four tables that belong to a known customer, each once, with its ``customer_id``."""
    shipments = t.shipments.join(t.customers.select("customer_id"), "customer_id", "left_semi").select(*t.shipments.columns)
    owners = shipments.select("shipment_id", "customer_id").distinct()
    return {
        name: (shipments if name == "shipments" else t.get(name).join(owners, "shipment_id").select(*t.get(name).columns, "customer_id")).distinct()
        for name in PUBLISHED
    }


def publish(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    """Write the four tables as a new version under ``root``; returns how many rows of each every customer has."""
    frames = {
        name: sorted_layout(df, (("customer_id", False), (TABLES[name].key, False)), partitions_to_write(t.get(name)))
        for name, df in owned_tables(t).items()
    }
    paths = store.publish_version(spark, root, frames)["tables"]
    out = t.customers.select("customer_id").distinct()
    for name, count in PUBLISHED.items():
        rows = spark.read.parquet(*paths[name]).groupBy("customer_id").agg(F.count(F.lit(1)).alias(count))
        out = out.join(rows, "customer_id", "left")
    return out.select("customer_id", *(F.coalesce(count, F.lit(0)).alias(count) for count in PUBLISHED.values()))
