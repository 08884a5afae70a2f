"""Properties of whole jobs: partitioning invariance, idempotence, round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frostline.operators import integrity, quality, reports, sequence, views
from frostline.plans import jobs, layouts, snapshots, store
from frostline.session import scratch_path
from frostline.sources.tables import Tables, load_tables
from tests.builders import customer, event, invoice, location, make_tables, reading, shipment
from tests.conftest import canonical_rows


def _rows(df):
    return sorted(canonical_rows(df.collect()))


def _repartitioned(t: Tables, n: int) -> Tables:
    return Tables(**{name: df.repartition(n) for name, df in t.items()})


@pytest.mark.parametrize(
    "query",
    [
        reports.exception_severity_report,
        reports.worst_temperature_excursions,
        reports.driver_ranking,
        quality.structural_quality_report,
        views.shipment_current_status,
        quality.excursion_readings,
    ],
)
def test_results_ignore_partitioning(spark, tables_dir, query):
    t = load_tables(spark, tables_dir("odd"))
    assert canonical_rows(query(_repartitioned(t, 1)).collect()) == canonical_rows(query(_repartitioned(t, 7)).collect())


def test_sequence_is_dense_ordered_and_partition_independent(spark, tables_dir):
    history = load_tables(spark, tables_dir("odd")).shipment_status_history
    one = sequence.assign_sequence(history.repartition(1), ["created_at", "status_id"], start=5)
    many = sequence.assign_sequence(history.repartition(9), ["created_at", "status_id"], start=5)
    rows = one.select("created_at", "status_id", "seq").orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(5, 5 + history.count()))
    keys = [(r.created_at, r.status_id) for r in rows]
    assert keys == sorted(keys)
    assert _rows(one.select("status_id", "seq")) == _rows(many.select("status_id", "seq"))


def test_source_system_migration_is_idempotent(spark, tables_dir):
    shipments = load_tables(spark, tables_dir("sf0.001")).shipments
    once = jobs.migrate_source_system(shipments)
    twice = jobs.migrate_source_system(once)
    assert _rows(once) == _rows(twice)
    assert once.where(F.col("source_system").isNull()).count() == 0
    absent = jobs.migrate_source_system(shipments.drop("source_system"))
    assert {r[0] for r in absent.select("source_system").distinct().collect()} == {"SYNTHETIC_GENERATOR"}


def test_snapshot_restores_exactly_and_refuses_the_primary(spark, tables_dir):
    folder = tables_dir("sf0.001")
    t = load_tables(spark, folder)
    root = scratch_path(spark, "test-snapshots")
    now = dt.datetime(2026, 7, 16, 1, 2, 3, tzinfo=dt.timezone.utc)
    manifest = snapshots.snapshot_tables(spark, t, root, now).collect()
    assert {r.snapshot_name for r in manifest} == {"snapshot-20260716T010203Z"}
    assert len(manifest) == 8
    with pytest.raises(Exception):
        snapshots.snapshot_tables(spark, t, root, now)
    snap = os.path.join(root, "snapshot-20260716T010203Z")
    with pytest.raises(snapshots.RestoreError):
        snapshots.restore_snapshot(spark, snap, folder, primary=folder)
    target = os.path.join(root, "restored")
    row = snapshots.restore_snapshot(spark, snap, target, primary=folder).first()
    assert (row.restore_check, row.shipments) == ("PASS", t.shipments.count())
    again = snapshots.digests(store.read_store(spark, target)).collect()
    assert sorted((r.table_name, r.row_count, r.checksum) for r in again) == sorted(
        (r.table_name, r.row_count, r.checksum) for r in manifest
    )


def test_checksum_sees_a_single_changed_value(spark, tables_dir):
    invoices = load_tables(spark, tables_dir("sf0.001")).invoices
    changed = invoices.withColumn(
        "amount", F.when(F.col("invoice_id") == F.lit(invoices.first().invoice_id), F.col("amount") + 1).otherwise(F.col("amount"))
    )
    assert store.table_digest(invoices).first().checksum != store.table_digest(changed).first().checksum
    assert store.table_digest(invoices).first().checksum == store.table_digest(invoices.repartition(5)).first().checksum


def test_layouts_serve_the_worklists_identically(spark, tables_dir):
    t = load_tables(spark, tables_dir("odd"))
    root = scratch_path(spark, "test-layouts")
    paths = layouts.write_all_layouts(t, root)
    read = {n: spark.read.parquet(p) for n, p in paths.items()}
    assert _rows(views.latest_status_count(t)) == _rows(views.latest_status_count(t, layout=read["layout_status_history"]))
    assert _rows(views.shipment_current_status(t)) == _rows(
        views.shipment_current_status(t.replace(shipment_status_history=read["layout_status_history"]))
    )
    assert canonical_rows(views.oldest_open_shipments(t).collect()) == canonical_rows(
        views.oldest_open_shipments(None, extract=read["layout_open_shipments"]).collect()
    )
    assert canonical_rows(views.oldest_outstanding_invoices(t).collect()) == canonical_rows(
        views.oldest_outstanding_invoices(None, extract=read["layout_outstanding_invoices"]).collect()
    )
    for cid in (1, 42, 7):
        since = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
        assert _rows(views.customer_delivery_slice(t, cid, since)) == _rows(
            views.customer_delivery_slice(None, cid, since, extract=read["layout_customer_deliveries"])
        )


def test_status_layout_keeps_each_shipment_together_newest_first(spark, tables_dir):
    t = load_tables(spark, tables_dir("sf0.001"))
    path = os.path.join(scratch_path(spark, "test-status-layout"), "h.parquet")
    layout = layouts.write_layout(t, "layout_status_history", path)
    rows = layout.select("shipment_id", "status_time", "status_id", F.input_file_name().alias("f")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.shipment_id, r.status_time, r.status_id))
    for seq in by_file.values():
        assert seq == sorted(seq, key=lambda x: (x[0], -x[1].timestamp(), -x[2]))
    assert layout.count() == t.shipment_status_history.count()


def _clean_tables(spark):
    return make_tables(
        spark,
        customers=[customer(1, email="ops@example.test")],
        locations=[location(1, "Alpha", address_line="1 Main"), location(2, "Beta", address_line="2 Main")],
        drivers=[{"driver_id": 1, "first_name": "A", "last_name": "B", "license_number": "L1", "hire_date": dt.date(2020, 1, 1), "active": True}],
        vehicles=[{"vehicle_id": 1, "unit_number": "U1", "vehicle_type": "TRACTOR", "model_year": 2020, "refrigerated": True, "active": True}],
        shipments=[shipment(1)],
        shipment_status_history=[event(1, 1, "CREATED", "2026-02-26 08:00:00"), event(2, 1, "DELIVERED", "2026-03-02 07:00:00")],
        temperature_readings=[reading(1, 1, "2.50")],
        invoices=[invoice(1, 1, "PENDING", "2026-04-01")],
    )


def test_quality_gate_passes_clean_data_and_fails_dirty_data(spark, tables_dir):
    clean = quality.quality_gate(quality.structural_quality_report(_clean_tables(spark)))
    assert quality.enforce_quality_gate(clean)["passed"] is True
    dirty = quality.quality_gate(quality.structural_quality_report(load_tables(spark, tables_dir("sf0.001"))))
    with pytest.raises(quality.QualityGateError, match="One or more structural data-quality checks failed"):
        quality.enforce_quality_gate(dirty)
    short = quality.quality_gate(quality.structural_quality_report(_clean_tables(spark)).limit(14))
    with pytest.raises(quality.QualityGateError, match="Expected 15 structural checks, found 14"):
        quality.enforce_quality_gate(short)


def test_clean_store_is_published_with_layouts_and_views(spark):
    t = _clean_tables(spark)
    assert integrity.validate_all(t).count() == 0
    root = scratch_path(spark, "test-store")
    manifest = store.publish_version(spark, root, dict(t.items()))
    published = store.read_store(spark, root)
    assert store.current_manifest(spark, root)["version"] == manifest["version"]
    assert _rows(published.shipments) == _rows(t.shipments)


def test_append_is_all_or_nothing_and_happens_once(spark):
    t = _clean_tables(spark)
    root = scratch_path(spark, "test-append")
    store.publish_version(spark, root, {"shipment_status_history": t.shipment_status_history})
    batch = make_tables(spark, shipment_status_history=[event(3, 1, "IN_TRANSIT", "2026-03-01 09:00:00")]).shipment_status_history
    stored = store.read_store_table(spark, store.current_manifest(spark, root), "shipment_status_history")
    assert jobs.validate_batch(t, "shipment_status_history", batch, stored).count() == 0
    assert store.append_batch(spark, root, "shipment_status_history", batch)[1] is True
    assert store.append_batch(spark, root, "shipment_status_history", batch)[1] is False
    stored = store.read_store_table(spark, store.current_manifest(spark, root), "shipment_status_history")
    assert stored.count() == 3
    clash = make_tables(spark, shipment_status_history=[event(3, 1, "IN_TRANSIT", "2026-03-01 09:00:00"), event(9, 77, "CREATED", "2026-03-01 09:00:00")]).shipment_status_history
    found = {(r.constraint_name, r.row_key) for r in jobs.validate_batch(t, "shipment_status_history", clash, stored).collect()}
    assert found == {
        ("shipment_status_history_pkey", "3"),
        ("uq_shipment_status_event", "3"),
        ("fk_status_shipment", "9"),
    }


def test_reload_is_repeatable(spark, tables_dir):
    folder = tables_dir("sf0.001")
    first = jobs.reload_store(spark, folder, out=scratch_path(spark, "test-reload"))
    second = jobs.reload_store(spark, folder, out=scratch_path(spark, "test-reload"))
    assert _rows(first) == _rows(second)
