"""Jobs that write several results, checked against the operators that they run."""

import pytest

from frostline.operators import quality, reports
from frostline.plans import jobs
from frostline.sources.tables import StoredTypeError, check_stored_types, load_tables
from frostline.streaming import sink
from tests.builders import customer, event, invoice, location, make_tables, reading, shipment, ts


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_business_reports_are_written_whole(spark, tables_dir, tmp_path):
    t = load_tables(spark, tables_dir("sf0.001"))
    counts = {r.report_name: r.row_count for r in jobs.run_business_reports(spark, tables_dir("sf0.001"), str(tmp_path)).collect()}
    assert set(counts) == set(reports.REPORTS) and len(counts) == 12
    for name, report in reports.REPORTS.items():
        written = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert same(written, report(t)) and written.count() == counts[name], name


@pytest.fixture
def clean(spark, tmp_path):
    """One delivered and billed shipment that passes every check."""
    vehicle = {"vehicle_id": 1, "unit_number": "U", "vehicle_type": "TRACTOR", "model_year": 2020, "refrigerated": True, "active": True}
    t = make_tables(
        spark, customers=[customer(1)], locations=[location(1), location(2)], drivers=[{"driver_id": 1}], vehicles=[vehicle], shipments=[shipment(1)],
        shipment_status_history=[event(1, 1, "DELIVERED", "2026-03-02 07:00:00")], temperature_readings=[reading(1, 1, "9.00")],
        invoices=[invoice(1, 1, "PAID", "2026-05-01", paid_at=ts("2026-04-01"))],
    )
    for name, df in t.items():
        df.write.parquet(f"{tmp_path}/clean/{name}.parquet")
    return f"{tmp_path}/clean"


def test_acceptance_goes_on_when_all_checks_pass(spark, clean, tmp_path):
    rows = jobs.acceptance_suite(spark, clean, str(tmp_path / "out"), enforce=True).collect()
    assert [r.section for r in rows] == ["structural"] * 15 + ["operational"] * 6
    assert {r.result for r in rows} == {"PASS", "REVIEW"} and sum(r.issue_count for r in rows) == 2
    written = spark.read.parquet(f"{tmp_path}/out/excursion_readings.parquet")
    assert same(written, quality.excursion_readings(load_tables(spark, clean)))


def test_acceptance_stops_when_a_check_fails(spark, tables_dir, tmp_path):
    with pytest.raises(quality.QualityGateError):
        jobs.acceptance_suite(spark, tables_dir("sf0.001"), str(tmp_path / "out"), enforce=True)
    assert [p.name for p in (tmp_path / "out").iterdir()] == ["structural_quality_report.parquet"]


def test_other_stored_types_are_refused(spark, clean):
    check_stored_types(spark, clean)
    shipments = spark.read.parquet(f"{clean}/shipments.parquet")
    shipments.withColumn("weight_kg", shipments.weight_kg.cast("double")).write.mode("overwrite").parquet(f"{clean}-2/shipments.parquet")
    for name, df in load_tables(spark, clean).items():
        if name != "shipments":
            df.write.parquet(f"{clean}-2/{name}.parquet")
    with pytest.raises(StoredTypeError, match="shipments.weight_kg is stored as double"):
        jobs.load_tables_schema(spark, f"{clean}-2")
    assert all(load_tables(spark, clean).descriptions.values())


def test_a_small_extract_is_one_file(spark, tables_dir, tmp_path):
    jobs.layout_open_shipments(spark, tables_dir("sf0.001"), str(tmp_path))
    assert len([p for p in (tmp_path / "layout_open_shipments.parquet").iterdir() if p.suffix == ".parquet"]) == 1


def test_a_batch_looks_at_its_own_folder_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "completed_attempts", None)
    df = spark.range(3)
    first = sink.write_once(df, str(tmp_path), 4, "batch")
    assert sink.write_once(df, str(tmp_path), 4, "batch").endswith(first) and sink.write_once(df, str(tmp_path), 5, "batch") != first
