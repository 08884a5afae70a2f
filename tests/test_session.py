"""Session helpers: shared scratch folders and input-sized partition counts."""

from __future__ import annotations

import os

from frostline.session import partitions_for, scratch_path
from frostline.sources.tables import load_tables


def test_scratch_paths_are_new_each_time(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_partition_count_follows_file_bytes(spark, tables_dir):
    readings = load_tables(spark, tables_dir("sf0.001")).temperature_readings
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(readings) == floor
    assert partitions_for(readings, target_bytes=1024) > floor
    size = os.path.getsize(os.path.join(tables_dir("sf0.001"), "temperature_readings.parquet"))
    assert partitions_for(readings, target_bytes=1) == size
    assert partitions_for(readings.unionByName(readings), target_bytes=1) == 2 * size


def test_checkpointed_input_keeps_its_partition_count(spark, tables_dir):
    readings = load_tables(spark, tables_dir("sf0.001")).temperature_readings
    joined = readings.join(readings.select("shipment_id").distinct(), "shipment_id")
    saved = joined.repartition(13).checkpoint(eager=True)
    assert partitions_for(saved) == max(13, int(spark.conf.get("spark.sql.shuffle.partitions")))
