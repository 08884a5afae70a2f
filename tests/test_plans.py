"""Plan shape: no Python UDFs, filters and projections reach the scan, no event-log windows."""

from __future__ import annotations

import contextlib
import re
import io

import pytest

from frostline.operators import quality, reports, views
from frostline.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def t(spark, tables_dir):
    return load_tables(spark, tables_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_run_without_python(t, name):
    text = plan(reports.REPORTS[name](t))
    assert "Python" not in text and "ArrowEval" not in text


def test_latest_status_aggregates_instead_of_windowing(t):
    text = plan(views.shipment_current_status(t))
    assert "Window" not in text
    assert "partial_max" in text


def test_worklist_filters_reach_the_scan(t):
    slice_plan = formatted(views.customer_delivery_slice(t))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(actual_delivery_at), EqualTo(customer_id,42)" in slice_plan
    open_plan = formatted(views.oldest_open_shipments(t))
    assert "IsNull(actual_delivery_at)" in open_plan
    invoice_plan = formatted(views.oldest_outstanding_invoices(t))
    assert "In(payment_status, [OVERDUE,PENDING])" in invoice_plan or "In(payment_status, [PENDING,OVERDUE])" in invoice_plan


def test_latest_status_count_reads_one_column(t):
    text = formatted(views.latest_status_count(t))
    assert "ReadSchema: struct<shipment_id:bigint>" in text


@pytest.mark.parametrize("report", [quality.structural_quality_report, quality.operational_exception_summary])
def test_quality_reports_scan_readings_once(t, report):
    assert formatted(report(t)).count("temperature_readings.parquet") == 1


def test_excursions_are_filtered_before_copies_are_dropped(t):
    text = quality.excursion_reading_count(t)._jdf.queryExecution().optimizedPlan().toString()
    # in the printed tree, what comes first in the plan stands further down
    assert text.index("Aggregate [reading_id") < text.index("abs((temperature_c")


def test_reading_totals_combine_before_every_shuffle(t):
    text = plan(reports.worst_temperature_excursions(t))
    assert "Window" not in text
    # the per (shipment, temperature) counts are partial aggregates ahead of their exchange
    assert re.search(r"HashAggregate\(keys=\[shipment_id#\d+L?, temperature_c#\d+\], functions=\[partial_count", text)


def test_latest_status_combines_per_partition(t):
    text = plan(views.shipment_current_status(t))
    partial = text.index("partial_max")
    exchange = text.index("Exchange hashpartitioning(shipment_id")
    # in the printed tree the partial aggregate sits below (after) the exchange
    assert partial > exchange


def test_no_window_partitions_readings_in_excursion_episodes(t):
    from frostline.operators.operations import excursion_episodes

    text = plan(excursion_episodes(t))
    windows = [line for line in text.split("\n") if "Window [" in line]
    # the only windows are the numbering offsets, one row per partition
    assert windows and all("windowspecdefinition(_part" in line for line in windows)


def test_excursion_readings_scan_readings_once(t):
    assert formatted(quality.excursion_readings(t)).count("temperature_readings.parquet") == 1


def test_foreign_keys_read_each_child_once(t):
    from frostline.operators import integrity
    from frostline.sources.schema import TABLES

    found = integrity.foreign_key_violations(t.shipments, TABLES["shipments"], dict(t.items()))
    assert formatted(found).count("shipments.parquet") == 1
