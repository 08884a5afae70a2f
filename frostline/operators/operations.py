"""Operational monitoring beyond the business reports.

* :func:`lane_monthly_performance` tracks each lane's delivered volume,
  on-time rate and revenue month by month, to spot lanes that degrade.
* :func:`event_arrival_lag` measures how late lifecycle events and logger
  readings reach the store (arrival ``created_at`` minus the event's own
  time), per source table and arrival day, to size store-and-forward delays
  and the lateness a streaming job must tolerate.
* :func:`excursion_episodes` finds runs of consecutive out-of-range readings
  per shipment and sensor (door openings, reefer faults) for claims and audits.

All of them group on several keys with map-side combining, so a busy lane or a busy
day never concentrates in one task; location labels join only to the
per-lane rollup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.operators.reports import delivery_month
from frostline.operators.sequence import assign_sequence
from frostline.sources.tables import Tables

# An arrival more than this many hours after its event counts as late.
LATE_ARRIVAL_HOURS = 1


def lane_monthly_performance(t: Tables) -> DataFrame:
    """Per known lane and delivery month: deliveries, on-time rate and delivered revenue."""
    per = (
        t.shipments.where(T.delivered())
        .groupBy("origin_location_id", "destination_location_id", delivery_month().alias("delivery_month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_shipments"),
            T.count_where(T.on_time()).alias("_on_time"),
            F.sum("agreed_revenue").cast(DecimalType(22, 2)).alias("delivered_revenue"),
        )
    )
    label = F.concat(F.col("city"), F.lit(", "), F.col("province_state"))
    origin = t.locations.select(F.col("location_id").alias("origin_location_id"), label.alias("origin"))
    destination = t.locations.select(F.col("location_id").alias("destination_location_id"), label.alias("destination"))
    return (
        per.join(origin, "origin_location_id")
        .join(destination, "destination_location_id")
        .select(
            "origin_location_id",
            "destination_location_id",
            "origin",
            "destination",
            "delivery_month",
            "delivered_shipments",
            T.pct(F.col("_on_time"), F.col("delivered_shipments")).alias("on_time_pct"),
            "delivered_revenue",
        )
        .orderBy("delivery_month", "origin_location_id", "destination_location_id")
    )


def _lag_by_day(df: DataFrame, source: str, id_col: str, time_col: str) -> DataFrame:
    lag = T.hours_between(F.col(time_col), F.col("created_at"))
    late = lag > F.lit(LATE_ARRIVAL_HOURS * T.MICROS_PER_HOUR)
    distinct = df.select(id_col, time_col, "created_at").distinct()
    return (
        distinct.where(F.col("created_at").isNotNull() & F.col(time_col).isNotNull())
        .groupBy(T.utc_date("created_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            T.count_where(late).alias("late_arrivals"),
            F.sum(lag).alias("_lag_us"),
            F.max(lag).alias("_max_us"),
        )
        .select(
            F.lit(source).alias("source_table"),
            "arrival_date",
            "arrivals",
            "late_arrivals",
            T.round_ratio(F.col("_lag_us"), F.col("arrivals") * F.lit(T.MICROS_PER_HOUR), 2, DecimalType(18, 2)).alias(
                "mean_lag_hours"
            ),
            T.round_ratio(F.col("_max_us"), F.lit(T.MICROS_PER_HOUR), 2, DecimalType(18, 2)).alias("max_lag_hours"),
        )
    )


def event_arrival_lag(t: Tables) -> DataFrame:
    """Per source table and UTC arrival day: arrivals, late arrivals, mean and maximum lag in hours.

    Exact repeated rows (same id) count once; rows missing either instant are left out.
    """
    parts = [
        _lag_by_day(t.shipment_status_history, "shipment_status_history", "status_id", "status_time"),
        _lag_by_day(t.temperature_readings, "temperature_readings", "reading_id", "recorded_at"),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("source_table", "arrival_date")


def excursion_episodes(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """Runs of consecutive excursion readings per shipment and sensor.

    Readings of a (shipment, sensor) are ordered by time, then reading id; an
    episode is a maximal run of consecutive readings whose deviation from the
    shipment's target is above ``threshold``. One row per episode:
    shipment_id, sensor_id, started_at, ended_at, duration_hours,
    excursion_readings and peak_deviation_c.

    Gaps and islands without a per-sensor window: every reading gets a dense
    number in the global (shipment, sensor, time, id) order, excursion
    readings get a second one in the same order, and within a run the
    difference of the two is constant. Both numberings are range-partitioned
    (so a trip logging a third of all readings spreads over many tasks), and
    episodes are then a grouped aggregate with map-side combining.
    """
    order = ["shipment_id", "sensor_id", "recorded_at", "reading_id"]
    readings = T.distinct_readings(t.temperature_readings, "shipment_id", "sensor_id", "recorded_at", "temperature_c")
    targets = t.shipments.select("shipment_id", "required_temperature_c")
    scored = readings.join(targets, "shipment_id").withColumn(
        "_dev", T.deviation(F.col("temperature_c"), F.col("required_temperature_c"))
    )
    numbered = assign_sequence(scored.select(*order, "_dev"), order, name="_all")
    excursions = numbered.where(F.col("_dev") > F.lit(threshold))
    runs = assign_sequence(excursions, order, name="_exc")
    return (
        runs.groupBy("shipment_id", "sensor_id", (F.col("_all") - F.col("_exc")).alias("_island"))
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            F.count(F.lit(1)).alias("excursion_readings"),
            F.max("_dev").cast(DecimalType(7, 2)).alias("peak_deviation_c"),
        )
        .select(
            "shipment_id",
            "sensor_id",
            "started_at",
            "ended_at",
            T.round_ratio(
                T.hours_between(F.col("started_at"), F.col("ended_at")), F.lit(T.MICROS_PER_HOUR), 2, DecimalType(18, 2)
            ).alias("duration_hours"),
            "excursion_readings",
            "peak_deviation_c",
        )
        .orderBy("shipment_id", "sensor_id", "started_at")
    )
