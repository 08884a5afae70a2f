"""Loading with a quarantine, and a validated store built from what it let through."""

from collections import Counter

import pytest

from frostline.operators import integrity, views
from frostline.plans import jobs, quarantine, store
from frostline.sources.schema import TABLE_NAMES, TABLES
from frostline.sources.tables import load_raw_tables, load_tables
from tests.builders import customer, event, invoice, location, make_tables, reading, shipment


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def loaded(request, spark, tables_dir, tmp_path_factory):
    folder, root = tables_dir(request.param), str(tmp_path_factory.mktemp("store"))
    report = jobs.load_with_quarantine(spark, folder, root).collect()
    return folder, report, store.current_manifest(spark, root), root


def test_accepted_rows_keep_every_rule(spark, loaded):
    t = store.read_store(spark, "", loaded[2])
    assert integrity.validate_all(t).collect() == [] and integrity.conform_types(t).isEmpty()
    assert all(not t.get(name).isEmpty() for name in TABLE_NAMES)


def test_accepted_and_set_aside_rows_are_the_input(spark, loaded):
    folder, report, manifest, _ = loaded
    reported = Counter(r.table_name for r in report)
    for name, df in load_raw_tables(spark, folder).items():
        key = TABLES[name].key
        aside = spark.read.parquet(*manifest["tables"][quarantine.ASIDE.format(name)])
        ids = store.read_store_table(spark, manifest, name).select(key).union(aside.select(key)).collect()
        assert sorted(map(str, ids)) == sorted(map(str, df.distinct().select(key).collect()))
        assert aside.count() == reported[name]
        # what was set aside is kept as it came
        others = [c for c in df.columns if c != "source_system"]
        assert aside.select(*others).exceptAll(df.distinct().select(*others)).isEmpty()


def test_invalid_rows_are_those_that_the_validators_report(spark, loaded):
    folder, report, _, _ = loaded
    t = load_tables(spark, folder)
    t = t.replace(shipments=jobs.migrate_source_system(t.shipments))
    found = integrity.validate_not_null(t).union(integrity.validate_checks(t)).select("table_name", "row_key")
    found = found.union(integrity.conform_types(load_raw_tables(spark, folder)).select("table_name", "row_key"))
    assert {tuple(r) for r in found.collect()} == {(r.table_name, r.row_key) for r in report if r.reason == "invalid"}


@pytest.mark.parametrize("broadcast_rows", [quarantine.BROADCAST_ROWS, 0])
def test_reasons_in_order_and_down_to_the_last_child(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(quarantine, "BROADCAST_ROWS", broadcast_rows)
    t = make_tables(
        spark,
        customers=[customer(1, email="a"), customer(2, email="a"), customer(3, customer_type="SHOP", email="b"), customer(4, email="b"), customer(4, email="b")],
        locations=[location(1), location(2)],
        shipments=[
            shipment(1, driver_id=77), shipment(2, customer_id=2), shipment(3, customer_id=4, vehicle_id=None), shipment(4, reference_number="REF-3"),
            shipment(5, customer_id=None), shipment(6, customer_id=3, origin_location_id=2, destination_location_id=1),
        ],
        shipment_status_history=[event(1, 1, "CREATED", "2026-03-01"), event(2, 1, "CREATED", "2026-03-01"), event(3, 2, "CREATED", "2026-03-01"), event(4, 9, "LOST", "2026-03-01")],
        temperature_readings=[reading(1, 3, "2.00"), reading(1, 3, "2.00"), reading(2, 4, "2.00")],
        invoices=[invoice(1, 1, "PENDING", "2026-05-01"), invoice(2, 1, "PENDING", "2026-05-01"), invoice(3, 6, "PENDING", "2026-05-01")],
    )
    manifest = quarantine.load(spark, str(tmp_path), t)
    assert {tuple(r) for r in quarantine.report(spark, manifest).collect()} == {
        ("customers", "2", "duplicate"), ("customers", "3", "invalid"),
        ("shipments", "2", "orphan"), ("shipments", "4", "duplicate"), ("shipments", "5", "invalid"), ("shipments", "6", "orphan"),
        ("shipment_status_history", "2", "duplicate"), ("shipment_status_history", "3", "orphan"), ("shipment_status_history", "4", "invalid"),
        ("temperature_readings", "2", "orphan"), ("invoices", "1", "duplicate"), ("invoices", "3", "orphan"),
    }
    kept = {r.shipment_id: r for r in store.read_store_table(spark, manifest, "shipments").collect()}
    assert set(kept) == {1, 3} and kept[1].driver_id is None and kept[1].vehicle_id is None


def test_whole_rows_are_shuffled_once(spark, written_plans):
    t = make_tables(spark, customers=[customer(1)], locations=[location(1), location(2)], shipments=[shipment(1)], temperature_readings=[reading(1, 1, "2.00")])
    quarantine.judge(spark, t)
    judged = [plan for columns, plan in written_plans if "_reason" in columns]
    assert len(judged) == len(TABLE_NAMES)
    assert [plan.count("Exchange hashpartitioning") for plan in judged] == [1] * len(TABLE_NAMES)


def test_a_shipment_without_source_repeats_the_one_with_the_default(spark, tmp_path):
    t = make_tables(
        spark, customers=[customer(1)], locations=[location(1), location(2)],
        shipments=[shipment(1, source_system=None), shipment(1, source_system="SYNTHETIC_GENERATOR")],
    )
    manifest = quarantine.load(spark, str(tmp_path), t)
    assert quarantine.report(spark, manifest).isEmpty() and store.read_store_table(spark, manifest, "shipments").count() == 1


def test_clean_tables_become_a_store_whose_views_follow_appends(spark, loaded, tmp_path):
    # the accepted rows, as plain tables
    clean, root = str(tmp_path / "clean"), str(tmp_path / "store")
    for name, df in store.read_store(spark, "", loaded[2]).items():
        df.write.parquet(f"{clean}/{name}.parquet")
    assert jobs.build_validated_store(spark, clean, root).isEmpty()
    first = store.current_manifest(spark, root)
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    source, built = load_tables(spark, clean), store.read_store(spark, root)
    assert all(same(built.get(name), df) for name, df in source.items())
    open_now = spark.read.parquet(f"{root}/layouts/{first['version']}/layout_open_shipments.parquet")
    assert open_now.count() == source.shipments.where("actual_delivery_at IS NULL").count()
    assert same(spark.table("vw_shipment_current_status"), views.shipment_current_status(built))

    # an event that arrives later shows in the view without another step
    last = built.shipment_status_history.selectExpr("max(status_id) + 1", "max(status_time) + INTERVAL 1 DAY").first()
    sid = built.shipments.first().shipment_id
    row = built.shipment_status_history.limit(1).selectExpr(
        f"{last[0]}L AS status_id", f"{sid}L AS shipment_id", "'CANCELLED' AS status", f"TIMESTAMP '{last[1]}' AS status_time", "'late news' AS notes", "created_at"
    )
    for _ in range(2):  # the second time it is known already
        assert jobs.append_batch(spark, built, root, "shipment_status_history", row).isEmpty()
    assert store.read_store(spark, root).shipment_status_history.count() == built.shipment_status_history.count() + 1
    assert spark.table("vw_shipment_current_status").where(f"shipment_id = {sid}").first().notes == "late news"
    # a second build of the same input writes the same tables
    assert jobs.build_validated_store(spark, clean, root).isEmpty()
    assert all(same(df, source.get(name)) for name, df in store.read_store(spark, root).items())
    assert store.current_manifest(spark, root)["version"] > first["version"]
