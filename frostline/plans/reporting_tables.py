"""The three reporting views as stored tables, kept up to date as rows arrive.

A refresh finds the keys that new rows touch and works out the views for these alone: shipments with a new event,
customers with a new shipment, new invoices. Rows that differ from the stored ones replace them, in one
new version for all three tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import terms as T
from frostline.operators import views
from frostline.plans import keyed_tables
from frostline.session import checkpoint_root
from frostline.sources.tables import Tables

# The key of each stored view.
VIEW_KEYS = {
    "vw_shipment_current_status": "shipment_id",
    "vw_customer_delivery_performance": "customer_id",
    "vw_invoice_aging": "invoice_id",
}


def touched_rows(known: Tables, new: Tables, as_of=T.AS_OF) -> dict[str, DataFrame]:
    """The views' rows over ``known``, for the keys that the rows of ``new`` (all of them also in ``known``) touch."""

    def only(table: str, ids: DataFrame) -> DataFrame:
        return known.get(table).join(ids, ids.columns, "left_semi")

    moved = new.shipment_status_history.select("shipment_id").union(new.shipments.select("shipment_id")).distinct()
    served = new.shipments.select("customer_id").union(new.customers.select("customer_id")).distinct()
    status = known.replace(shipments=only("shipments", moved), shipment_status_history=only("shipment_status_history", moved))
    performance = known.replace(shipments=only("shipments", served), customers=only("customers", served))
    return {
        "vw_shipment_current_status": views.shipment_current_status(status),
        "vw_customer_delivery_performance": views.customer_delivery_performance(performance),
        "vw_invoice_aging": views.invoice_aging(new, as_of),
    }


def refresh(spark: SparkSession, root: str, known: Tables, new: Tables, as_of=T.AS_OF) -> DataFrame:
    """Take the rows of ``new`` into the stored views under ``root``: view_name, rows_added, rows_changed, row_count.

    ``known`` has all rows up to now, ``new`` included. Rows that were taken in before change nothing.
    """
    checkpoint_root(spark)
    changes, counts = {}, []
    for view, rows in touched_rows(known, new, as_of).items():
        key = VIEW_KEYS[view]
        others = [c for c in rows.columns if c != key]
        stored = keyed_tables.read(spark, root, view, rows.schema)
        stored = stored.select(key, F.struct(*others).alias("_stored"))
        same = F.struct(*others).eqNullSafe(F.col("_stored"))
        # computed once: what is counted is what is written
        differs = rows.join(stored, key, "left").where(~same).withColumn("_new", F.col("_stored").isNull()).drop("_stored").checkpoint()
        counts.append(differs.agg(T.count_where(F.col("_new")).alias("rows_added"), T.count_where(~F.col("_new")).alias("rows_changed")))
        if not differs.isEmpty():
            changes[view] = keyed_tables.Change(key, differs.select(*rows.columns))
    if changes:
        keyed_tables.upsert(spark, root, changes)
    report = []
    for (view, key), count in zip(VIEW_KEYS.items(), counts):
        total = keyed_tables.read(spark, root, view, spark.createDataFrame([], f"{key} bigint").schema).agg(F.count(F.lit(1)).alias("row_count"))
        report.append(count.crossJoin(total).select(F.lit(view).alias("view_name"), "rows_added", "rows_changed", "row_count"))
    return reduce(DataFrame.unionByName, report)
