"""One wide row per shipment for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.operators.views import OUTSTANDING_STATUSES
from frostline.sources.tables import Tables


def shipment_mart(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """Every shipment with its parties, lane, status, lateness, temperature record and billing.

    Events, readings and invoices are reduced to one row a shipment before they are joined. Parties and places
    that are missing or unknown are null; counts and sums are 0 where nothing matches.
    """
    place = F.concat("city", F.lit(", "), "province_state")
    at = lambda role: t.locations.select(F.col("location_id").alias(f"{role}_location_id"), place.alias(role))
    driver = F.concat("first_name", F.lit(" "), "last_name").alias("driver_name")
    status = T.latest_events(t.shipment_status_history).select("shipment_id", F.col("status").alias("current_status"))
    readings = T.reading_stats(t.temperature_readings, t.shipments, threshold)
    billing = t.invoices.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").alias("invoiced_amount"),
        T.sum_where(F.col("payment_status").isin(*OUTSTANDING_STATUSES), F.col("amount")).alias("outstanding_amount"),
    )
    late = T.hours_between(F.col("scheduled_delivery_at"), F.col("actual_delivery_at"))
    or_zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind)
    money = DecimalType(22, 2)
    return (
        t.shipments.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left")
        .join(at("origin"), "origin_location_id", "left")
        .join(at("destination"), "destination_location_id", "left")
        .join(t.drivers.select("driver_id", driver), "driver_id", "left")
        .join(t.vehicles.select("vehicle_id", "unit_number"), "vehicle_id", "left")
        .join(status, "shipment_id", "left")
        .join(readings, "shipment_id", "left")
        .join(billing, "shipment_id", "left")
        .select(
            "shipment_id",
            "reference_number",
            "customer_name",
            "origin",
            "destination",
            "driver_name",
            "unit_number",
            "current_status",
            T.round_ratio(late, F.lit(T.MICROS_PER_HOUR), 2, DecimalType(14, 2)).alias("hours_late"),
            or_zero("total_readings", "bigint").alias("reading_count"),
            or_zero("excursion_readings", "bigint").alias("excursion_count"),
            F.col("max_deviation_c").cast("decimal(7,2)").alias("max_deviation_c"),
            or_zero("invoice_count", "bigint").alias("invoice_count"),
            or_zero("invoiced_amount", money).alias("invoiced_amount"),
            or_zero("outstanding_amount", money).alias("outstanding_amount"),
        )
    )
