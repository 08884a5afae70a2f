"""Moving the readings of long-closed trips out of the live table.

The live table, the archive and its daily summary change in one version of the store, so a run that is stopped
leaves all three as they were, and no reading is lost or doubled. Readings that arrive later for a closed trip
move in the next run, which sums up only the trips that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.plans import store
from frostline.sources.schema import TABLES

LIVE, ARCHIVE, SUMMARY = "temperature_readings", "archived_readings", "archived_reading_days"
TEMPERATURE = DecimalType(5, 2)


def daily_summary(readings: DataFrame, shipments: DataFrame, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """Per trip and UTC day: readings (copies count once), extremes, exact mean and excursions.

    Readings are counted per temperature first, so a trip with many readings joins its target with few rows.
    """
    day = T.utc_date("recorded_at").alias("reading_date")
    per = T.distinct_readings(readings, "shipment_id", "recorded_at", "temperature_c").groupBy("shipment_id", day, "temperature_c")
    counts = per.agg(F.count(F.lit(1)).alias("n")).join(shipments.select("shipment_id", "required_temperature_c").hint("shuffle_hash"), "shipment_id")
    warm = T.deviation(F.col("temperature_c"), F.col("required_temperature_c")) > F.lit(threshold)
    return counts.groupBy("shipment_id", "reading_date").agg(
        F.sum("n").alias("reading_count"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        T.exact_mean(F.sum(F.col("temperature_c") * F.col("n").cast("decimal(18,0)")), F.sum("n"), 2, TEMPERATURE).alias("mean_temperature_c"),
        F.coalesce(F.sum(F.when(warm, F.col("n"))), F.lit(0)).alias("excursion_count"),
    )


def archive_readings(spark: SparkSession, root: str, shipments: DataFrame, readings: DataFrame, cutoff, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """Archive the readings of trips delivered before ``cutoff``; returns the summary of the whole archive.

    The live table is the one stored under ``root``, or ``readings`` while there is none.
    """
    before = (store.current_manifest(spark, root) or {"tables": {}})["tables"]
    read = lambda paths: spark.read.schema(TABLES[LIVE].schema()).parquet(*paths)
    live = read(before[LIVE]) if LIVE in before else readings
    # ids are hashed, so that the readings, many of which can belong to one trip, needn't be sorted by trip
    closed = shipments.where(F.col("actual_delivery_at") < T.instant_lit(cutoff)).select("shipment_id").hint("shuffle_hash")
    moved = live.join(closed, "shipment_id", "left_semi").select(*live.columns)
    if SUMMARY in before and moved.isEmpty():
        return spark.read.parquet(*before[SUMMARY])
    written = store.write_frames(root, {LIVE: live.join(closed, "shipment_id", "left_anti").select(*live.columns), ARCHIVE: moved})
    archive = before.get(ARCHIVE, []) + written[ARCHIVE]
    if SUMMARY not in before:
        days = daily_summary(read(archive), shipments, threshold)
    else:
        touched = read(written[ARCHIVE]).select("shipment_id").distinct().hint("shuffle_hash")
        days = daily_summary(read(archive).join(touched, "shipment_id", "left_semi"), shipments, threshold)
        days = spark.read.parquet(*before[SUMMARY]).join(touched, "shipment_id", "left_anti").select(*days.columns).unionByName(days)
    written |= store.write_frames(root, {SUMMARY: days})

    def swap(tables: dict) -> dict:
        if tables.get(ARCHIVE) != before.get(ARCHIVE):
            raise RuntimeError("another run archived readings in the meantime")
        # readings that arrived since the live table was read stay in it
        arrived = [p for p in tables.get(LIVE, []) if p not in before.get(LIVE, [])]
        return tables | written | {LIVE: written[LIVE] + arrived, ARCHIVE: archive}

    manifest = store.commit(spark, root, swap)
    return spark.read.parquet(*manifest["tables"][SUMMARY])
