"""Publishing the three reporting views to SQL users.

The views are SQL text over the table locations, so every query of a view
re-reads the tables as they are at that time. Their logic matches
:mod:`frostline.operators.views`: the latest event per shipment is a grouped
``max`` of (status_time, status_id, ...), which pre-aggregates before the
shuffle; customers keep a row without shipments; invoices age against the
publishing date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import terms as T
from frostline.sources.schema import TABLES
from frostline.sources.tables import table_path

# One-line description of each published view.
VIEW_DESCRIPTIONS = {
    "vw_shipment_current_status": "Where each shipment stands now, by its newest event.",
    "vw_customer_delivery_performance": "How punctually each customer's freight arrives, and what it earns.",
    "vw_invoice_aging": "Which invoices are settled, due or late on the reporting date, and how late.",
}

CURRENT_STATUS_SQL = """
SELECT l.shipment_id, s.reference_number, l.e.status AS current_status,
       l.e.status_time AS status_time, l.e.notes AS notes
FROM (SELECT shipment_id, max(struct(status_time, status_id, status, notes)) AS e
      FROM {history} GROUP BY shipment_id) l
JOIN {shipments} s ON s.shipment_id = l.shipment_id
"""

# The on-time rate is 100 x on time / delivered in hundredths, rounded half away
# from zero: floor((2n + d) / 2d) on whole numbers, corrected by one where the
# decimal quotient was rounded across an integer.
CUSTOMER_PERFORMANCE_SQL = """
WITH per AS (
  SELECT customer_id, count(*) AS shipments,
         count_if(actual_delivery_at IS NOT NULL) AS delivered,
         count_if(actual_delivery_at > scheduled_delivery_at) AS late,
         count_if(actual_delivery_at <= scheduled_delivery_at) AS on_time,
         sum(CASE WHEN actual_delivery_at IS NOT NULL THEN agreed_revenue END) AS revenue
  FROM {shipments} GROUP BY customer_id),
frac AS (
  SELECT *, CAST(on_time AS DECIMAL(38,0)) * 20000 + delivered AS num,
            CAST(delivered AS DECIMAL(38,0)) * 2 AS den
  FROM per WHERE delivered > 0),
rounded AS (
  SELECT customer_id, CAST(floor(num / den) AS DECIMAL(38,0)) AS q0, num, den FROM frac)
SELECT c.customer_id, c.customer_name,
       coalesce(p.shipments, 0) AS shipment_count,
       coalesce(p.delivered, 0) AS delivered_count,
       coalesce(p.late, 0) AS late_count,
       CAST((r.q0 - CASE WHEN r.q0 * r.den > r.num THEN 1 ELSE 0 END
                  + CASE WHEN (r.q0 + 1) * r.den <= r.num THEN 1 ELSE 0 END) / 100 AS DECIMAL(5,2)) AS on_time_pct,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS delivered_revenue
FROM {customers} c
LEFT JOIN per p ON p.customer_id = c.customer_id
LEFT JOIN rounded r ON r.customer_id = c.customer_id
"""

INVOICE_AGING_SQL = """
SELECT invoice_id, invoice_number, shipment_id, amount, payment_status, due_date,
       DATE'{as_of}' AS as_of_date,
       CASE WHEN payment_status = 'PAID' THEN 'PAID'
            WHEN due_date >= DATE'{as_of}' THEN 'CURRENT'
            WHEN datediff(DATE'{as_of}', due_date) BETWEEN 1 AND 30 THEN '1-30 DAYS'
            WHEN datediff(DATE'{as_of}', due_date) BETWEEN 31 AND 60 THEN '31-60 DAYS'
            WHEN datediff(DATE'{as_of}', due_date) BETWEEN 61 AND 90 THEN '61-90 DAYS'
            ELSE '90+ DAYS' END AS aging_bucket
FROM {invoices}
"""


def _sql_text(text: str) -> str:
    return text.replace("'", "\\'")


# The tables that the views read.
VIEW_TABLES = ("customers", "shipments", "shipment_status_history", "invoices")


def publish_views(spark: SparkSession, root: str, as_of=T.AS_OF, database: str | None = None) -> DataFrame:
    """Register the three views over the tables under ``root``; returns view_name and row_count for each."""
    return _publish(spark, {name: [table_path(root, name)] for name in VIEW_TABLES}, as_of, database)


def publish_store_views(spark: SparkSession, manifest: dict, as_of=T.AS_OF, database: str | None = None) -> DataFrame | None:
    """Register the three views over one version of a store; None while it lacks a table that they read.

    Jobs that commit a version call this with it, so the views show the newest version.
    """
    if not all(manifest["tables"].get(name) for name in VIEW_TABLES):
        return None
    return _publish(spark, {name: manifest["tables"][name] for name in VIEW_TABLES}, as_of, database)


def _publish(spark: SparkSession, folders: dict[str, list[str]], as_of, database: str | None) -> DataFrame:
    """Register the views over the folders of each table.

    Views are session views unless ``database`` names a catalog database, in
    which case they are created there for every SQL user of the catalog.
    """
    paths = {
        name: "(" + " UNION ALL ".join(f"SELECT {', '.join(TABLES[name].column_names)} FROM parquet.`{f}`" for f in found) + ")"
        for name, found in folders.items()
    }
    bodies = {
        "vw_shipment_current_status": CURRENT_STATUS_SQL.format(
            history=paths["shipment_status_history"], shipments=paths["shipments"]
        ),
        "vw_customer_delivery_performance": CUSTOMER_PERFORMANCE_SQL.format(
            customers=paths["customers"], shipments=paths["shipments"]
        ),
        "vw_invoice_aging": INVOICE_AGING_SQL.format(
            invoices=paths["invoices"], as_of=T.as_date(as_of).isoformat()
        ),
    }
    kind = "VIEW" if database else "TEMPORARY VIEW"
    names = {}
    for view, body in bodies.items():
        qualified = f"{database}.{view}" if database else view
        spark.sql(
            f"CREATE OR REPLACE {kind} {qualified} COMMENT '{_sql_text(VIEW_DESCRIPTIONS[view])}' AS {body}"
        )
        names[view] = qualified
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count"
        )
        for view, qualified in names.items()
    ]
    return reduce(DataFrame.unionByName, counts)
