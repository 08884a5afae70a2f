"""Corrections leave whole, consistent tables, and a second run finds nothing."""

from frostline.plans import jobs, store
from frostline.sources.tables import load_tables
from tests.builders import customer, location, make_tables, shipment


def test_every_delivery_is_billed_once(spark, tables_dir, tmp_path):
    t = load_tables(spark, tables_dir("sf0.001"))
    issued = jobs.issue_missing_invoices(spark, tables_dir("sf0.001"), out=str(tmp_path)).collect()
    manifest = store.current_manifest(spark, str(tmp_path))
    stored = store.read_store_table(spark, manifest, "invoices")
    assert issued and stored.count() == t.invoices.count() + len(issued)
    assert t.invoices.exceptAll(stored).isEmpty()
    assert t.shipments.where("actual_delivery_at IS NOT NULL AND agreed_revenue >= 0").join(stored, "shipment_id", "left_anti").isEmpty()
    assert jobs.issue_missing_invoices(spark, tables_dir("sf0.001"), out=str(tmp_path)).isEmpty()
    assert store.current_manifest(spark, str(tmp_path)) == manifest


def test_facilities_with_one_address_become_one(spark, tmp_path):
    full = {"address_line": "1 Quay  Rd", "postal_code": "A1"}
    places = [location(5, **full), location(3, **full | {"address_line": " 1 QUAY rd "}), location(9, **full), location(4, **full | {"postal_code": None}), location(7, **full | {"address_line": "1 Quáy Rd"})]
    t = make_tables(spark, customers=[customer(1)], locations=places, shipments=[shipment(1, origin_location_id=5, destination_location_id=9), shipment(2, origin_location_id=None, destination_location_id=5)])
    for name, df in t.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    run = lambda: sorted(tuple(r) for r in jobs.unify_locations(spark, f"{tmp_path}/in", str(tmp_path / "out")).collect())
    assert run() == [(5, 3, 1, 1), (9, 3, 0, 1)]
    manifest = store.current_manifest(spark, str(tmp_path / "out"))
    assert {r.location_id for r in store.read_store_table(spark, manifest, "locations").collect()} == {3, 4, 7}
    ends = {r.shipment_id: (r.origin_location_id, r.destination_location_id) for r in store.read_store_table(spark, manifest, "shipments").collect()}
    assert ends == {1: (3, 3), 2: (None, 3)}
    assert run() == [] and store.current_manifest(spark, str(tmp_path / "out")) == manifest
