"""Boundaries pinned with small hand-made tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from frostline.operators import integrity, quality, reports, views
from frostline.sources.schema import TABLES
from tests.builders import customer, event, invoice, location, make_tables, reading, shipment, ts


def test_empty_shipments_give_one_summary_row(spark):
    t = make_tables(spark)
    row = reports.executive_summary(t).first()
    assert (row.total_shipments, row.delivered_shipments, row.open_or_cancelled_shipments) == (0, 0, 0)
    assert row.on_time_delivery_pct is None and row.delivered_revenue is None and row.estimated_margin is None


def test_customer_without_shipments(spark):
    t = make_tables(spark, customers=[customer(1), customer(2)], shipments=[shipment(10)])
    top = {r.customer_id for r in reports.customer_performance(t).collect()}
    assert top == {1}
    perf = {r.customer_id: r for r in views.customer_delivery_performance(t).collect()}
    assert perf[2].shipment_count == 0 and perf[2].on_time_pct is None and perf[2].delivered_revenue == Decimal("0.00")


def test_undelivered_customer_sorts_last_and_stays_out_of_the_mean(spark):
    t = make_tables(
        spark,
        customers=[customer(1), customer(2), customer(3)],
        shipments=[
            shipment(1, customer_id=1, agreed_revenue=Decimal("300.00")),
            shipment(2, customer_id=2, agreed_revenue=Decimal("100.00")),
            shipment(3, customer_id=3, actual_delivery_at=None),
        ],
    )
    order = [r.customer_id for r in reports.customer_performance(t).collect()]
    assert order == [1, 2, 3]
    above = reports.above_average_customers(t).collect()
    assert [(r.customer_id, r.revenue_above_average) for r in above] == [(1, Decimal("100.00"))]


def test_equal_event_times_pick_the_higher_status_id(spark):
    t = make_tables(
        spark,
        shipments=[shipment(1)],
        shipment_status_history=[
            event(15, 1, "DELAYED", "2026-03-02 09:00:00"),
            event(16, 1, "DELIVERED", "2026-03-02 09:00:00"),
            event(16, 1, "DELIVERED", "2026-03-02 09:00:00"),
            event(3, 1, "CREATED", "2026-02-27 08:00:00"),
        ],
    )
    rows = views.shipment_current_status(t).collect()
    assert [(r.shipment_id, r.current_status) for r in rows] == [(1, "DELIVERED")]
    assert views.latest_status_count(t).first()[0] == 1


def test_shipment_without_events_is_absent_and_counted(spark):
    t = make_tables(spark, customers=[customer(1)], shipments=[shipment(1), shipment(2)],
                    shipment_status_history=[event(1, 1, "DELIVERED", "2026-03-02 07:00:00")])
    assert {r.shipment_id for r in views.shipment_current_status(t).collect()} == {1}
    assert quality.dq_missing_history(t).first().issue_count == 1


def test_deviation_of_exactly_three_is_not_an_excursion(spark):
    t = make_tables(
        spark,
        customers=[customer(1)],
        shipments=[shipment(1, required_temperature_c=Decimal("2.00"))],
        temperature_readings=[reading(1, 1, "5.00"), reading(2, 1, "5.01"), reading(2, 1, "5.01"), reading(3, 1, "-1.00")],
    )
    assert quality.excursion_reading_count(t).first().issue_count == 1
    worst = reports.worst_temperature_excursions(t).first()
    assert (worst.total_readings, worst.excursion_readings, worst.maximum_deviation_c) == (3, 1, Decimal("3.01"))


def test_aging_bucket_boundaries(spark):
    as_of = dt.date(2026, 7, 16)
    days = [0, 1, 30, 31, 60, 61, 90, 91]
    rows = [invoice(i, i, "PENDING", (as_of - dt.timedelta(days=n)).isoformat()) for i, n in enumerate(days, 1)]
    rows.append(invoice(99, 99, "VOID", "2025-01-01"))
    t = make_tables(spark, invoices=rows)
    got = {r.invoice_id: r.aging_bucket for r in views.invoice_aging(t, as_of).collect()}
    assert [got[i] for i in range(1, 9)] == [
        "CURRENT", "1-30 DAYS", "1-30 DAYS", "31-60 DAYS", "31-60 DAYS", "61-90 DAYS", "61-90 DAYS", "90+ DAYS"
    ]
    assert got[99] == "90+ DAYS"
    assert quality.outstanding_invoice_count(t).first().issue_count == 8


def test_invoice_off_by_one_cent_passes(spark):
    t = make_tables(
        spark,
        shipments=[shipment(1), shipment(2)],
        invoices=[invoice(1, 1, "PENDING", "2026-04-01", "100.01"), invoice(2, 2, "PENDING", "2026-04-01", "100.02")],
    )
    assert quality.dq_invoice_amount_mismatch(t).first().issue_count == 1


def test_months_without_deliveries_use_the_previous_existing_month(spark):
    t = make_tables(
        spark,
        shipments=[
            shipment(1, actual_delivery_at=ts("2026-01-10 00:00:00"), agreed_revenue=Decimal("100.00")),
            shipment(2, actual_delivery_at=ts("2026-03-10 00:00:00"), agreed_revenue=Decimal("150.00")),
        ],
    )
    rows = reports.monthly_revenue_growth(t).collect()
    assert [(r.delivery_month, r.previous_month_revenue, r.revenue_growth_pct) for r in rows] == [
        (dt.date(2026, 1, 1), None, None),
        (dt.date(2026, 3, 1), Decimal("100.00"), Decimal("50.00")),
    ]
    trend = reports.rolling_monthly_trend(t).collect()
    assert trend[1].rolling_3_month_revenue == Decimal("125.00")


def test_revenue_tie_at_rank_three_keeps_both(spark):
    revenues = ["400.00", "300.00", "200.00", "200.00"]
    t = make_tables(
        spark,
        customers=[customer(i) for i in range(1, 5)],
        shipments=[shipment(i, customer_id=i, agreed_revenue=Decimal(r)) for i, r in enumerate(revenues, 1)],
    )
    rows = reports.top_customers_by_month(t).collect()
    assert [(r.revenue_rank, r.customer_id) for r in rows] == [(1, 1), (2, 2), (3, 3), (3, 4)]


def test_two_locations_in_one_city_are_separate_lanes(spark):
    t = make_tables(
        spark,
        locations=[location(1, "Alpha"), location(2, "Beta"), location(3, "Beta")],
        shipments=[shipment(1, destination_location_id=2), shipment(2, destination_location_id=3)],
    )
    rows = reports.lane_volume(t).collect()
    assert len(rows) == 2 and {r.destination for r in rows} == {"Beta, ON"}


def test_null_keys_never_collide(spark):
    t = make_tables(spark, customers=[customer(1, email=None), customer(2, email=None), customer(3, email="a@x"), customer(4, email="a@x")])
    got = sorted(r.row_key for r in integrity.validate_unique(t).collect())
    assert got == ["3", "4"]


def test_null_references_form_one_duplicate_group_in_the_structural_check(spark):
    t = make_tables(spark, shipments=[shipment(1, reference_number=None), shipment(2, reference_number=None), shipment(3)])
    assert quality.dq_duplicate_references(t).first().issue_count == 1


def test_invoiced_shipment_blocks_the_cascade(spark):
    t = make_tables(
        spark,
        shipments=[shipment(1), shipment(2)],
        shipment_status_history=[event(1, 1, "CANCELLED", "2026-02-28 08:00:00"), event(2, 2, "CANCELLED", "2026-02-28 08:00:00")],
        invoices=[invoice(1, 1, "PENDING", "2026-04-01")],
    )
    counts, remaining = integrity.delete_cascade(t)
    assert remaining is None
    assert {r.table_name: (r.rows_removed, r.refused) for r in counts.collect()}["shipments"] == (0, True)
    blockers = integrity.delete_restrict(t, "shipments", t.shipments.select("shipment_id"))
    assert [(r.parent_key, r.child_table, r.constraint_name) for r in blockers.collect()] == [
        (1, "invoices", "fk_invoice_shipment")
    ]


def test_cascade_removes_events_and_readings(spark):
    t = make_tables(
        spark,
        shipments=[shipment(1), shipment(2)],
        shipment_status_history=[event(1, 1, "CANCELLED", "2026-02-28 08:00:00"), event(2, 2, "CREATED", "2026-02-26 08:00:00")],
        temperature_readings=[reading(1, 1, "2.00"), reading(1, 1, "2.00"), reading(2, 2, "2.00")],
    )
    counts, remaining = integrity.delete_cascade(t)
    by_table = {r.table_name: (r.rows_removed, r.rows_remaining, r.refused) for r in counts.collect()}
    assert by_table == {
        "shipments": (1, 1, False),
        "shipment_status_history": (1, 1, False),
        "temperature_readings": (2, 1, False),
    }
    assert remaining["temperature_readings"].count() == 1


def test_set_null_is_idempotent(spark):
    t = make_tables(
        spark,
        drivers=[{"driver_id": 1, "first_name": "A", "last_name": "B", "license_number": "L1", "hire_date": dt.date(2020, 1, 1), "active": False}],
        shipments=[shipment(1), shipment(2, driver_id=None)],
    )
    cleared, dim, ships = integrity.delete_set_null(t)
    assert [(r.shipment_id, r.previous_id) for r in cleared.collect()] == [(1, 1)]
    again, _, _ = integrity.delete_set_null(t.replace(drivers=dim, shipments=ships))
    assert again.count() == 0


def test_checks_pass_on_null_and_fail_only_on_false(spark):
    t = make_tables(
        spark,
        invoices=[
            invoice(1, 1, "PAID", "2026-04-01", paid_at=None),
            invoice(2, 2, "PENDING", "2026-04-01"),
            {**invoice(3, 3, None, "2026-04-01"), "payment_status": None},
        ],
    )
    got = sorted((r.constraint_name, r.row_key) for r in integrity.validate_checks(t).collect())
    assert got == [("chk_paid_timestamp", "1")]


@pytest.mark.parametrize("status", ["Delivered", "DELIVERED "])
def test_statuses_compare_exactly(spark, status):
    t = make_tables(spark, shipments=[shipment(1)], shipment_status_history=[event(1, 1, status, "2026-03-02 07:00:00")])
    assert quality.dq_delivered_mismatch(t).first().issue_count == 1


def test_excursion_episodes_split_on_normal_readings_and_sensors(spark):
    from frostline.operators.operations import excursion_episodes

    hours = ["2026-03-01 0%d:00:00" % h for h in range(8)]
    temps = ["9.00", "9.50", "2.00", "8.00", "8.00", "2.00", "2.00", "7.00"]
    rows = [reading(i + 1, 1, temp, hours[i]) for i, temp in enumerate(temps)]
    rows.append(reading(2, 1, "9.50", hours[1]))  # an exact repeat counts once
    rows.append(reading(50, 1, "9.00", hours[2], sensor="LG-00001-B"))
    t = make_tables(spark, shipments=[shipment(1, required_temperature_c=Decimal("2.00"))], temperature_readings=rows)
    got = [
        (r.sensor_id, r.started_at.hour, r.ended_at.hour, r.excursion_readings, r.peak_deviation_c, r.duration_hours)
        for r in excursion_episodes(t).collect()
    ]
    assert got == [
        ("LG-00001", 0, 1, 2, Decimal("7.50"), Decimal("1.00")),
        ("LG-00001", 3, 4, 2, Decimal("6.00"), Decimal("1.00")),
        ("LG-00001", 7, 7, 1, Decimal("5.00"), Decimal("0.00")),
        ("LG-00001-B", 2, 2, 1, Decimal("7.00"), Decimal("0.00")),
    ]


def test_conformance_reports_wrong_kinds_overflow_and_length(spark):
    from frostline.sources.schema import SHIPMENTS

    # Stored as text, as a careless export might; the values are made up for the test.
    raw = spark.createDataFrame(
        [
            (1, "R" * 40, "12.345", "1.5"),
            (2, "R" * 41, "not a number", "2"),
            (3, "ok", "123456789.99", "999.999"),
        ],
        "shipment_id long, reference_number string, weight_kg string, required_temperature_c string",
    )
    got = sorted((r.row_key, r.column_name, r.problem) for r in integrity.conform_problems(raw, SHIPMENTS).collect())
    assert got == [
        ("2", "reference_number", "too_long"),
        ("2", "weight_kg", "not_castable"),
        ("3", "required_temperature_c", "overflow"),
        ("3", "weight_kg", "overflow"),
    ]
    conformed = {r.shipment_id: r for r in integrity.conform(raw, SHIPMENTS).collect()}
    assert conformed[1].weight_kg == Decimal("12.35") and conformed[1].required_temperature_c == Decimal("1.50")
    assert conformed[2].weight_kg is None


def test_defaults_fill_only_omitted_columns(spark):
    from frostline.sources.schema import CUSTOMERS, INVOICES

    now = dt.datetime(2026, 7, 16, 12, tzinfo=dt.timezone.utc)
    omitted = make_tables(spark, customers=[customer(1)]).customers.drop("active", "created_at")
    filled = integrity.apply_defaults(omitted, CUSTOMERS, now).first()
    assert filled.active is True and filled.created_at == dt.datetime(2026, 7, 16, 12)
    explicit = make_tables(spark, invoices=[{**invoice(1, 1, None, "2026-04-01"), "payment_status": None}]).invoices
    kept = integrity.apply_defaults(explicit, INVOICES, now).first()
    assert kept.payment_status is None
    report = integrity.default_fill_report({"customers": omitted, "invoices": explicit}, now)
    got = {(r.table_name, r.column_name): (r.default_value, r.rows_filled) for r in report.collect()}
    assert got[("customers", "active")] == ("true", 1)
    assert got[("customers", "created_at")] == ("2026-07-16T12:00:00+00:00", 1)
    assert got[("invoices", "payment_status")] == ("PENDING", 0)


def test_active_exceptions_put_unscheduled_first_and_allow_negative_hours(spark):
    t = make_tables(
        spark,
        customers=[customer(1)],
        shipments=[
            shipment(1, actual_delivery_at=None, scheduled_delivery_at=None),
            shipment(2, actual_delivery_at=None, scheduled_delivery_at=ts("2026-07-15 21:45:00")),
            shipment(3, actual_delivery_at=None, scheduled_delivery_at=ts("2026-07-16 01:30:00")),
            shipment(4, actual_delivery_at=None, scheduled_delivery_at=ts("2026-07-10 00:00:00")),
        ],
        shipment_status_history=[
            event(1, 1, "IN_TRANSIT", "2026-07-01 00:00:00"),
            event(2, 2, "DELAYED", "2026-07-15 22:00:00"),
            event(3, 3, "PICKED_UP", "2026-07-14 00:00:00"),
            event(4, 4, "in_transit", "2026-07-09 00:00:00"),
        ],
    )
    rows = [(r.reference_number, r.hours_past_scheduled_delivery) for r in reports.active_exceptions(t).collect()]
    assert rows == [("REF-1", None), ("REF-2", Decimal("2.3")), ("REF-3", Decimal("-1.5"))]


def test_worklists_exclude_unscheduled_and_unknown_customers(spark):
    t = make_tables(
        spark,
        shipments=[
            shipment(1, actual_delivery_at=None, scheduled_delivery_at=None),
            shipment(2, actual_delivery_at=None, scheduled_delivery_at=ts("2026-07-15 23:59:59")),
            shipment(3, actual_delivery_at=None, scheduled_delivery_at=ts("2026-07-16 00:00:00")),
        ],
    )
    assert [r.shipment_id for r in views.oldest_open_shipments(t).collect()] == [2]
    assert views.customer_delivery_slice(t, customer_id=999).count() == 0


def test_rows_are_not_sorted_to_look_up_their_shipment(spark, written_plans):
    t = make_tables(spark, shipments=[shipment(1)], temperature_readings=[reading(1, 1, "2.00"), reading(2, 9, "2.00")])
    found = integrity.foreign_key_violations(t.temperature_readings, TABLES["temperature_readings"], dict(t.items()))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.row_key for r in found.collect()] == ["2"]
