"""Streaming jobs over arriving status events and temperature readings.

* :func:`start_current_status` keeps one row per shipment with its latest
  event. The per-shipment state is a streaming ``max`` of (status_time,
  status_id, ...), so late-arriving older events, exact repeats and re-sent
  events never move a status backwards, and the result does not depend on
  how arrivals are batched.
* :func:`start_excursion_monitor` counts readings per shipment and temperature. Exact
  repeats are removed by a streaming de-duplication on ``reading_id`` with no
  watermark (a repeat counts once however late it arrives), so the
  de-duplication state grows with the number of readings.
* :func:`start_validated_ingest` appends each arriving batch of events to a
  store only when it is clean against the stored keys.

Both aggregations combine rows within each partition before the shuffle, and
shipments are joined only when their tables are read, so a busy shipment does
not concentrate a batch. State is kept in RocksDB unless the session names
another store.

All three use a checkpoint location for their offsets and state; output is
written once per batch id (a replayed batch finds its completed output and
writes nothing), so a restarted query neither loses nor double-applies a
batch, and nothing written is ever overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions import terms as T
from frostline.sources.schema import TABLES
from frostline.streaming.sink import UpsertSink, completed_attempts, write_once


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` for ``table``."""
    reader = spark.readStream.schema(TABLES[table].schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names one.

    State that grows with the stream (every shipment, every reading id ever
    seen) then lives on executor disk rather than in JVM memory. A restarted
    query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def _start_upserts(updates: DataFrame, sink: UpsertSink, checkpoint: str) -> StreamingQuery:
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .start()
    )


def current_status_updates(events: DataFrame) -> DataFrame:
    """Streaming latest event per shipment."""
    latest = F.max(F.struct("status_time", "status_id", "status", "notes")).alias("e")
    return events.where("shipment_id IS NOT NULL").groupBy("shipment_id").agg(latest).select(
        "shipment_id",
        F.col("e.status").alias("current_status"),
        F.col("e.status_time").alias("status_time"),
        F.col("e.notes").alias("notes"),
        F.col("e.status_id").alias("status_id"),
    )


def start_current_status(
    events: DataFrame, sink_root: str, checkpoint: str, compact_every: int = 50
) -> tuple[StreamingQuery, UpsertSink]:
    prefer_rocksdb_state(events.sparkSession)
    sink = UpsertSink(sink_root, "shipment_id", compact_every=compact_every)
    return _start_upserts(current_status_updates(events), sink, checkpoint), sink


def current_status_table(spark: SparkSession, sink: UpsertSink, shipments: DataFrame) -> DataFrame:
    """The latest status of every known shipment that has events."""
    known = shipments.groupBy("shipment_id").agg(F.max("reference_number").alias("reference_number"))
    table = sink.table(spark).join(known, "shipment_id")
    return table.select("shipment_id", "reference_number", "current_status", "status_time", "notes")


def temperature_updates(readings: DataFrame) -> DataFrame:
    """Streaming counts of distinct readings per shipment and temperature."""
    return (
        readings.dropDuplicates(["reading_id"])
        .where("shipment_id IS NOT NULL")
        .groupBy("shipment_id", "temperature_c")
        .agg(F.count(F.lit(1)).alias("n"), F.max("recorded_at").alias("last_at"))
    )


def start_excursion_monitor(
    readings: DataFrame, sink_root: str, checkpoint: str, compact_every: int = 50
) -> tuple[StreamingQuery, UpsertSink]:
    prefer_rocksdb_state(readings.sparkSession)
    sink = UpsertSink(sink_root, "shipment_id", "temperature_c", compact_every=compact_every)
    return _start_upserts(temperature_updates(readings), sink, checkpoint), sink


def excursion_table(
    spark: SparkSession, sink: UpsertSink, shipments: DataFrame, threshold=T.EXCURSION_THRESHOLD
) -> DataFrame:
    """Reading totals of every known shipment that has readings.

    Readings with equal temperatures deviate equally from their shipment's target, so the counts per temperature
    give exact totals.
    """
    counts = sink.table(spark).join(shipments.select("shipment_id", "required_temperature_c"), "shipment_id")
    deviation = T.deviation(F.col("temperature_c"), F.col("required_temperature_c"))
    return counts.groupBy("shipment_id").agg(
        F.sum("n").alias("total_readings"),
        F.sum(F.when(deviation > F.lit(threshold), F.col("n")).otherwise(0)).alias("excursion_readings"),
        F.max(deviation).cast("decimal(7,2)").alias("max_deviation_c"),
        F.max("last_at").alias("last_recorded_at"),
    )


def start_validated_ingest(
    events: DataFrame,
    store_root: str,
    shipments: DataFrame,
    log_root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Validate every arriving batch of status events and append only clean ones.

    Each batch is checked for required values, the status check, unique keys
    within the batch and against the stored events, and references to known
    shipments. Clean batches are appended to the store (once, even if the
    batch is replayed); the batch log records rows, violations and whether it
    was appended, and rejected batches keep their violations for review.
    """
    from frostline.operators import integrity
    from frostline.plans import store

    spec = TABLES["shipment_status_history"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        rows = batch.count()
        manifest = store.current_manifest(spark, store_root)
        folder = store.batch_folder(spark, store_root, spec.name, batch)
        found = 0
        # a batch that was stored just before a stop would collide with its own rows
        replayed = store.is_appended(manifest, spec.name, folder) and not _logged_before(spark, log_root, batch_id, folder)
        if rows and not replayed:
            violations = integrity._union(
                [
                    integrity.not_null_violations(batch, spec),
                    integrity.check_violations(batch, spec),
                    integrity.unique_violations(batch, spec, stored=store.read_store_table(spark, manifest, spec.name)),
                    integrity.foreign_key_violations(batch, spec, {"shipments": shipments}),
                ],
                spark,
            ).persist()
            found = violations.count()
            if found:
                write_once(violations, os.path.join(log_root, "violations"), batch_id, "batch")
            else:
                store.append_batch(spark, store_root, spec.name, batch)
            violations.unpersist()
        write_once(
            spark.createDataFrame(
                [(batch_id, rows, found, found == 0, folder)],
                "batch_id long, rows bigint, violations bigint, appended boolean, folder string",
            ),
            os.path.join(log_root, "batches"),
            batch_id,
            "batch",
        )
        batch.unpersist()

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def _logged_before(spark: SparkSession, log_root: str, batch_id: int, folder: str) -> bool:
    """Whether an earlier batch with the same rows was logged, so that this one sends them again."""
    logs = [p for n, p in completed_attempts(spark, os.path.join(log_root, "batches")).items() if n < batch_id]
    return bool(logs) and not spark.read.parquet(*logs).where(F.col("folder") == folder).isEmpty()


def ingest_log(spark: SparkSession, log_root: str) -> DataFrame:
    """One row per processed batch: batch_id, rows, violations and whether it is stored."""
    paths = [p for _, p in sorted(completed_attempts(spark, os.path.join(log_root, "batches")).items())]
    return spark.read.parquet(*paths).select("batch_id", "rows", "violations", "appended")
