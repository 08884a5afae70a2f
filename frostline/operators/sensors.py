"""Temperature sensors compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.operators.trips import PLAUSIBLE_C
from frostline.sources.tables import Tables


def sensor_agreement(t: Tables, window_minutes: float = 5) -> DataFrame:
    """Per pair of sensors that measured the same shipment at most ``window_minutes`` apart: how far they differ.

    Most shipments have one sensor, so those with several are found first. Their readings are joined by
    spans of time as long as the window: each reading meets the later ones of its own span and of the next.
    """
    width = round(window_minutes * 60_000_000)
    readings = t.temperature_readings.where(F.col("temperature_c").between(*PLAUSIBLE_C)).select(
        "shipment_id", F.upper(F.trim("sensor_id")).alias("sensor"), F.unix_micros("recorded_at").alias("at"), "temperature_c"
    )
    sensors = readings.select("shipment_id", "sensor").distinct().groupBy("shipment_id").agg(F.count("sensor").alias("sensors"))
    shared = readings.join(sensors.where("sensors > 1"), "shipment_id", "left_semi").distinct()
    shared = shared.withColumn("span", F.floor(F.col("at") / F.lit(max(width, 1))))

    later = shared.select("shipment_id", "span", *(F.col(c).alias(f"later_{c}") for c in ("sensor", "at", "temperature_c")))
    first = shared.withColumn("span", F.explode(F.array("span", F.col("span") + 1)))
    met = first.join(later, ["shipment_id", "span"]).where(
        (F.col("later_at") - F.col("at") <= width)
        & (F.col("sensor") != F.col("later_sensor"))
        & (F.struct("at", "sensor") < F.struct("later_at", "later_sensor"))
    )
    difference = F.col("later_temperature_c") - F.col("temperature_c")
    pairs = met.select(
        "shipment_id",
        F.least("sensor", "later_sensor").alias("sensor_a"),
        F.greatest("sensor", "later_sensor").alias("sensor_b"),
        F.when(F.col("sensor") < F.col("later_sensor"), difference).otherwise(-difference).alias("difference"),
    )
    per_shipment = pairs.groupBy("sensor_a", "sensor_b", "shipment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("difference").alias("total"), F.max(F.abs("difference")).alias("largest")
    )
    per_pair = per_shipment.groupBy("sensor_a", "sensor_b").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("n").alias("comparison_count"),
        F.sum("total").alias("total"),
        F.max("largest").cast(DecimalType(5, 2)).alias("max_difference_c"),
    )
    mean = T.exact_mean(F.col("total"), F.col("comparison_count"), 2, DecimalType(5, 2))
    return per_pair.select(
        "sensor_a", "sensor_b", "shipment_count", "comparison_count", mean.alias("mean_difference_c"), "max_difference_c"
    )
