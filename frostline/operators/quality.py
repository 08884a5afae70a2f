"""Structural data-quality checks, operational exceptions and acceptance metrics.

Each structural check counts offending rows and reports ``check_name,
issue_count``. Checks that read the same inputs are evaluated in one
aggregation: the per-shipment existence flags (events, DELIVERED and
CANCELLED events, readings, invoices) are built once, keyed by shipment id,
and one pass over shipments counts every check that needs them. The full
report therefore scans each table a bounded number of times instead of once
per check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.operators import views
from frostline.sources.tables import Tables

# Structural check names, exactly as reported.
MISSING_REQUIRED = "Missing required shipment values"
DUPLICATE_REFERENCES = "Duplicate shipment reference numbers"
BROKEN_FOREIGN_KEYS = "Broken shipment foreign-key relationships"
SAME_ORIGIN_DESTINATION = "Origin and destination are identical"
INVALID_TIMELINES = "Invalid scheduled or actual timelines"
MISSING_HISTORY = "Shipments missing all status history"
DELIVERED_MISMATCH = "Delivered timestamp and DELIVERED event disagree"
CANCELLED_WITH_ACTIVITY = "Cancelled shipments contain pickup/delivery activity"
MISSING_READINGS = "Temperature-controlled trips missing readings"
DRY_GOODS_READINGS = "Dry-goods shipments contain temperature readings"
DUPLICATE_READINGS = "Duplicate sensor readings"
MISSING_INVOICES = "Delivered shipments missing invoices"
UNDELIVERED_INVOICES = "Invoices attached to undelivered shipments"
INVOICE_AMOUNT_MISMATCH = "Invoice amount differs from shipment revenue"
PAYMENT_MISMATCH = "Payment status and paid timestamp disagree"

# Operational exception names, exactly as reported.
LATE_DELIVERIES = "Late completed deliveries"
UNASSIGNED = "Currently unassigned, non-cancelled shipments"
EXCURSION_READINGS = "Temperature excursion readings (> 3 C from target)"
EXCURSION_SHIPMENTS = "Shipments with at least one temperature excursion"
OVERDUE_INVOICES = "Overdue invoices"
OUTSTANDING_INVOICES = "Outstanding invoice count"

STRUCTURAL_CHECK_COUNT = 15


def _c(name: str) -> Column:
    return F.col(name)


def _flag(name: str) -> Column:
    return F.coalesce(_c(name), F.lit(False))


# --- per-shipment existence flags ----------------------------------------

def shipment_flags(t: Tables, needed: set[str]) -> DataFrame:
    """Shipments with the requested existence flags (all keyed by shipment id).

    Flags: has_event, has_delivered_event, has_cancelled_event, has_reading,
    has_invoice. Each source is reduced to one row per shipment before the
    join, so the joins are one-to-one and share one hash partitioning.
    """
    out = t.shipments
    history_flags = [f for f in ("has_event", "has_delivered_event", "has_cancelled_event") if f in needed]
    if history_flags:
        aggs = {
            "has_event": F.max(F.lit(True)),
            "has_delivered_event": F.max(_c("status") == "DELIVERED"),
            "has_cancelled_event": F.max(_c("status") == "CANCELLED"),
        }
        flags = t.shipment_status_history.groupBy("shipment_id").agg(*[aggs[f].alias(f) for f in history_flags])
        out = out.join(flags, "shipment_id", "left")
    for flag, source in (("has_reading", t.temperature_readings), ("has_invoice", t.invoices)):
        if flag in needed:
            out = out.join(source.select("shipment_id").groupBy("shipment_id").agg(F.lit(True).alias(flag)), "shipment_id", "left")
    return out


def _resolved(t: Tables, base: DataFrame | None = None) -> DataFrame:
    """Shipments (or ``base``) with one flag per reference telling whether it resolves.

    Each dimension is reduced to its distinct ids and left-joined, so a
    shipment row is never repeated. A left outer join keeps the shipments on
    the side AQE may split when one customer or location holds a large share
    of them (an existence join could not be split).
    """
    def ids(df: DataFrame, key: str, flag: str, alias: str) -> DataFrame:
        return df.select(F.col(key).alias(alias)).distinct().withColumn(flag, F.lit(True))

    s = t.shipments if base is None else base
    s = s.join(ids(t.customers, "customer_id", "_cust_ok", "customer_id"), "customer_id", "left")
    s = s.join(ids(t.locations, "location_id", "_orig_ok", "origin_location_id"), "origin_location_id", "left")
    s = s.join(
        ids(t.locations, "location_id", "_dest_ok", "destination_location_id"), "destination_location_id", "left"
    )
    s = s.join(ids(t.drivers, "driver_id", "_drv_ok", "driver_id"), "driver_id", "left")
    s = s.join(ids(t.vehicles, "vehicle_id", "_veh_ok", "vehicle_id"), "vehicle_id", "left")
    return s


# --- check conditions -----------------------------------------------------
# Each check is (name, frame kind, condition over that frame's rows).

def _missing_required() -> Column:
    cols = [
        "reference_number",
        "customer_id",
        "origin_location_id",
        "destination_location_id",
        "scheduled_pickup_at",
        "scheduled_delivery_at",
        "cargo_type",
    ]
    return reduce(lambda a, b: a | b, [_c(c).isNull() for c in cols])


def _broken_fk() -> Column:
    return (
        ~_flag("_cust_ok")
        | ~_flag("_orig_ok")
        | ~_flag("_dest_ok")
        | (_c("driver_id").isNotNull() & ~_flag("_drv_ok"))
        | (_c("vehicle_id").isNotNull() & ~_flag("_veh_ok"))
    )


def _invalid_timelines() -> Column:
    return F.coalesce(_c("scheduled_delivery_at") <= _c("scheduled_pickup_at"), F.lit(False)) | F.coalesce(
        _c("actual_delivery_at") < _c("actual_pickup_at"), F.lit(False)
    )


def _cancelled_with_activity() -> Column:
    active = (
        _c("actual_pickup_at").isNotNull()
        | _c("actual_delivery_at").isNotNull()
        | _c("driver_id").isNotNull()
        | _c("vehicle_id").isNotNull()
    )
    return _flag("has_cancelled_event") & active


SHIPMENT_CHECKS = {
    MISSING_REQUIRED: ("shipments", _missing_required, set()),
    BROKEN_FOREIGN_KEYS: ("resolved", _broken_fk, set()),
    SAME_ORIGIN_DESTINATION: ("shipments", lambda: _c("origin_location_id") == _c("destination_location_id"), set()),
    INVALID_TIMELINES: ("shipments", _invalid_timelines, set()),
    MISSING_HISTORY: ("flags", lambda: ~_flag("has_event"), {"has_event"}),
    DELIVERED_MISMATCH: (
        "flags",
        lambda: _c("actual_delivery_at").isNotNull() != _flag("has_delivered_event"),
        {"has_delivered_event"},
    ),
    CANCELLED_WITH_ACTIVITY: ("flags", _cancelled_with_activity, {"has_cancelled_event"}),
    MISSING_READINGS: (
        "flags",
        lambda: _c("required_temperature_c").isNotNull() & _c("actual_pickup_at").isNotNull() & ~_flag("has_reading"),
        {"has_reading"},
    ),
    DRY_GOODS_READINGS: (
        "flags",
        lambda: _c("required_temperature_c").isNull() & _flag("has_reading"),
        {"has_reading"},
    ),
    MISSING_INVOICES: ("flags", lambda: T.delivered() & ~_flag("has_invoice"), {"has_invoice"}),
}

INVOICE_CHECKS = {
    UNDELIVERED_INVOICES: ("invoice_shipments", lambda: _c("actual_delivery_at").isNull()),
    INVOICE_AMOUNT_MISMATCH: ("invoice_shipments", None),  # tolerance-dependent, built below
    PAYMENT_MISMATCH: (
        "invoices",
        lambda: ((_c("payment_status") == "PAID") & _c("paid_at").isNull())
        | ((_c("payment_status") != "PAID") & _c("paid_at").isNotNull()),
    ),
}

# Report order of the fifteen structural checks.
STRUCTURAL_CHECKS = (
    MISSING_REQUIRED,
    DUPLICATE_REFERENCES,
    BROKEN_FOREIGN_KEYS,
    SAME_ORIGIN_DESTINATION,
    INVALID_TIMELINES,
    MISSING_HISTORY,
    DELIVERED_MISMATCH,
    CANCELLED_WITH_ACTIVITY,
    MISSING_READINGS,
    DRY_GOODS_READINGS,
    DUPLICATE_READINGS,
    MISSING_INVOICES,
    UNDELIVERED_INVOICES,
    INVOICE_AMOUNT_MISMATCH,
    PAYMENT_MISMATCH,
)


def _counts_to_rows(counts: DataFrame, names: list[str], label: str = "check_name") -> DataFrame:
    """Turn a one-row frame of named counts into one row per name."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, issue_count)").select(
        label, F.col("issue_count").cast("bigint")
    )


def _count_checks(frame: DataFrame, conditions: dict[str, Column], label: str = "check_name") -> DataFrame:
    counts = frame.agg(*[T.count_where(cond).alias(name) for name, cond in conditions.items()])
    return _counts_to_rows(counts, list(conditions), label)


def _shipment_frame(t: Tables, kind: str, needed: set[str]) -> DataFrame:
    if kind == "shipments":
        return t.shipments
    if kind == "resolved":
        return _resolved(t)
    return shipment_flags(t, needed)


def _invoice_shipments(t: Tables) -> DataFrame:
    return t.invoices.join(
        t.shipments.select("shipment_id", "actual_delivery_at", "agreed_revenue"), "shipment_id"
    )


def _amount_mismatch(tolerance) -> Column:
    return F.abs(_c("amount") - _c("agreed_revenue")) > F.lit(tolerance)


def duplicate_references(t: Tables) -> DataFrame:
    """Reference numbers (NULL as one value) held by two or more shipment rows."""
    dup = t.shipments.groupBy("reference_number").agg(F.count(F.lit(1)).alias("n")).where(_c("n") > 1)
    return dup.agg(F.count(F.lit(1)).alias(DUPLICATE_REFERENCES))


READING_KEY = ("shipment_id", "sensor_id", "recorded_at")


def reading_key_counts(t: Tables) -> DataFrame:
    """Distinct reading ids per (shipment, sensor, instant) key.

    Copies with the same reading id collapse first; the key includes the
    instant, so a shipment with a huge log still spreads over partitions.
    """
    keys = list(READING_KEY)
    return T.distinct_readings(t.temperature_readings, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_reading_keys(t: Tables) -> DataFrame:
    """(shipment, sensor, instant) keys held by two or more distinct reading ids."""
    return reading_key_counts(t).where(_c("n") > 1).agg(F.count(F.lit(1)).alias(DUPLICATE_READINGS))


def _single(t: Tables, name: str, tolerance=0.01) -> DataFrame:
    if name == DUPLICATE_REFERENCES:
        return _counts_to_rows(duplicate_references(t), [name])
    if name == DUPLICATE_READINGS:
        return _counts_to_rows(duplicate_reading_keys(t), [name])
    if name in SHIPMENT_CHECKS:
        kind, cond, needed = SHIPMENT_CHECKS[name]
        return _count_checks(_shipment_frame(t, kind, needed), {name: cond()})
    kind, cond = INVOICE_CHECKS[name]
    frame = _invoice_shipments(t) if kind == "invoice_shipments" else t.invoices
    condition = _amount_mismatch(tolerance) if name == INVOICE_AMOUNT_MISMATCH else cond()
    return _count_checks(frame, {name: condition})


def dq_missing_required(t: Tables) -> DataFrame:
    return _single(t, MISSING_REQUIRED)


def dq_duplicate_references(t: Tables) -> DataFrame:
    return _single(t, DUPLICATE_REFERENCES)


def dq_broken_foreign_keys(t: Tables) -> DataFrame:
    return _single(t, BROKEN_FOREIGN_KEYS)


def dq_same_origin_destination(t: Tables) -> DataFrame:
    return _single(t, SAME_ORIGIN_DESTINATION)


def dq_invalid_timelines(t: Tables) -> DataFrame:
    return _single(t, INVALID_TIMELINES)


def dq_missing_history(t: Tables) -> DataFrame:
    return _single(t, MISSING_HISTORY)


def dq_delivered_mismatch(t: Tables) -> DataFrame:
    return _single(t, DELIVERED_MISMATCH)


def dq_cancelled_with_activity(t: Tables) -> DataFrame:
    return _single(t, CANCELLED_WITH_ACTIVITY)


def dq_missing_readings(t: Tables) -> DataFrame:
    return _single(t, MISSING_READINGS)


def dq_dry_goods_readings(t: Tables) -> DataFrame:
    return _single(t, DRY_GOODS_READINGS)


def dq_duplicate_readings(t: Tables) -> DataFrame:
    return _single(t, DUPLICATE_READINGS)


def dq_missing_invoices(t: Tables) -> DataFrame:
    return _single(t, MISSING_INVOICES)


def dq_undelivered_invoices(t: Tables) -> DataFrame:
    return _single(t, UNDELIVERED_INVOICES)


def dq_invoice_amount_mismatch(t: Tables, tolerance=0.01) -> DataFrame:
    return _single(t, INVOICE_AMOUNT_MISMATCH, tolerance)


def dq_payment_mismatch(t: Tables) -> DataFrame:
    return _single(t, PAYMENT_MISMATCH)


def structural_counts(t: Tables, tolerance=0.01) -> DataFrame:
    """The fifteen structural counts, fused into three aggregations.

    Every shipment-level check runs in one pass over shipments joined with
    their existence flags and reference flags. Readings are scanned once: they are reduced to one row per
    shipment that tells both that it has readings and how many of their keys are shared, and readings of
    unknown shipments come along in an outer join for the latter. The three invoice checks share one pass
    over invoices joined with their shipment.
    """
    needed = set().union(*[need for _, _, need in SHIPMENT_CHECKS.values()]) - {"has_reading"}
    readings = reading_key_counts(t).groupBy("shipment_id").agg(F.lit(True).alias("has_reading"), T.count_where(_c("n") > 1).alias("_shared"))
    shipments = t.shipments.withColumn("_listed", F.lit(True)).join(readings, "shipment_id", "full")
    shipments = _resolved(t, shipment_flags(t.replace(shipments=shipments), needed))
    per_shipment = shipments.agg(
        *[T.count_where(_c("_listed") & cond()).alias(name) for name, (_, cond, _) in SHIPMENT_CHECKS.items()],
        F.coalesce(F.sum("_shared"), F.lit(0)).alias(DUPLICATE_READINGS),
    )
    known = t.shipments.select(
        "shipment_id", "actual_delivery_at", "agreed_revenue", F.lit(True).alias("_known")
    )
    invoices = t.invoices.join(known, "shipment_id", "left")
    parts = [
        _counts_to_rows(per_shipment, [*SHIPMENT_CHECKS, DUPLICATE_READINGS]),
        _counts_to_rows(duplicate_references(t), [DUPLICATE_REFERENCES]),
        _count_checks(
            invoices,
            {
                UNDELIVERED_INVOICES: _flag("_known") & _c("actual_delivery_at").isNull(),
                INVOICE_AMOUNT_MISMATCH: _flag("_known") & _amount_mismatch(tolerance),
                PAYMENT_MISMATCH: INVOICE_CHECKS[PAYMENT_MISMATCH][1](),
            },
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def structural_quality_report(t: Tables, tolerance=0.01) -> DataFrame:
    """All fifteen checks with PASS or FAIL; passes first, then by name."""
    return (
        structural_counts(t, tolerance)
        .withColumn("result", F.when(_c("issue_count") == 0, "PASS").otherwise("FAIL"))
        .orderBy(F.col("result").desc(), F.col("check_name").asc())
    )


class QualityGateError(RuntimeError):
    """Raised when the structural report does not fully pass."""


def quality_gate(report: DataFrame) -> DataFrame:
    """One row summarising the structural report: check count, failures, passed."""
    return report.agg(
        F.count(F.lit(1)).alias("check_count"),
        T.count_where((_c("issue_count") != 0) | (_c("result") != "PASS")).alias("failed_checks"),
    ).withColumn(
        "passed", (_c("check_count") == STRUCTURAL_CHECK_COUNT) & (_c("failed_checks") == 0)
    )


def enforce_quality_gate(gate: DataFrame) -> dict:
    """Fail the job unless the gate passed; returns the gate row when it did."""
    row = gate.first().asDict()
    if not row["passed"]:
        if row["check_count"] != STRUCTURAL_CHECK_COUNT:
            raise QualityGateError(f"Expected {STRUCTURAL_CHECK_COUNT} structural checks, found {row['check_count']}")
        raise QualityGateError("One or more structural data-quality checks failed")
    return row


# --- operational exceptions ----------------------------------------------

def late_delivery_count(t: Tables) -> DataFrame:
    return _count_checks(t.shipments, {LATE_DELIVERIES: T.late()}, "exception_name")


def unassigned_count(t: Tables) -> DataFrame:
    frame = shipment_flags(t, {"has_cancelled_event"})
    cond = _c("driver_id").isNull() & ~_flag("has_cancelled_event")
    return _count_checks(frame, {UNASSIGNED: cond}, "exception_name")


def _excursion_totals(t: Tables, threshold) -> DataFrame:
    """How many readings and how many shipments are out of range; only such readings are shuffled to drop their copies."""
    targets = t.shipments.where(_c("required_temperature_c").isNotNull()).select("shipment_id", "required_temperature_c")
    deviation = T.deviation(_c("temperature_c"), _c("required_temperature_c"))
    found = t.temperature_readings.join(targets, "shipment_id").where(deviation > F.lit(threshold))
    per_shipment = T.distinct_readings(found, "shipment_id").groupBy("shipment_id").agg(F.count(F.lit(1)).alias("n"))
    return per_shipment.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias(EXCURSION_READINGS), F.count(F.lit(1)).alias(EXCURSION_SHIPMENTS)
    )


def excursion_reading_count(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    return _counts_to_rows(_excursion_totals(t, threshold).select(EXCURSION_READINGS), [EXCURSION_READINGS], "exception_name")


def excursion_shipment_count(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    return _counts_to_rows(
        _excursion_totals(t, threshold).select(EXCURSION_SHIPMENTS), [EXCURSION_SHIPMENTS], "exception_name"
    )


def overdue_invoice_count(t: Tables) -> DataFrame:
    return _count_checks(t.invoices, {OVERDUE_INVOICES: _c("payment_status") == "OVERDUE"}, "exception_name")


def outstanding_invoice_count(t: Tables) -> DataFrame:
    cond = _c("payment_status").isin(*views.OUTSTANDING_STATUSES)
    return _count_checks(t.invoices, {OUTSTANDING_INVOICES: cond}, "exception_name")


def operational_exception_summary(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """The six exception counts marked REVIEW, largest first.

    Shipment-only and invoice-only counts share one aggregation each; the two
    excursion counts share one pass over the readings.
    """
    parts = [
        _count_checks(
            shipment_flags(t, {"has_cancelled_event"}),
            {
                LATE_DELIVERIES: T.late(),
                UNASSIGNED: _c("driver_id").isNull() & ~_flag("has_cancelled_event"),
            },
            "exception_name",
        ),
        _counts_to_rows(_excursion_totals(t, threshold), [EXCURSION_READINGS, EXCURSION_SHIPMENTS], "exception_name"),
        _count_checks(
            t.invoices,
            {
                OVERDUE_INVOICES: _c("payment_status") == "OVERDUE",
                OUTSTANDING_INVOICES: _c("payment_status").isin(*views.OUTSTANDING_STATUSES),
            },
            "exception_name",
        ),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .withColumn("result", F.lit("REVIEW"))
        .orderBy(F.col("issue_count").desc(), F.col("exception_name").asc())
    )


def excursion_readings(t: Tables, threshold=T.EXCURSION_THRESHOLD, limit: int | None = 15) -> DataFrame:
    """The excursion readings that deviate most from their shipment's target.

    Readings are compared with their targets first, so only excursions are
    shuffled to drop their copies.
    """
    details = ("reference_number", "cargo_type", "required_temperature_c")
    deviation = T.deviation(_c("temperature_c"), _c("required_temperature_c"))
    found = t.temperature_readings.join(t.shipments.select("shipment_id", *details), "shipment_id").where(
        deviation > F.lit(threshold)
    )
    out = (
        T.distinct_readings(found, "shipment_id", "temperature_c", "recorded_at", "sensor_id", *details)
        .withColumn("deviation_c", deviation)
        .orderBy(
            F.col("deviation_c").desc(),
            F.col("recorded_at").asc(),
            F.col("reference_number").asc_nulls_last(),
            F.col("sensor_id").asc(),
            F.col("reading_id").asc(),
        )
        .select(
            "reference_number",
            "cargo_type",
            F.col("required_temperature_c").alias("target_temperature_c"),
            F.col("temperature_c").alias("recorded_temperature_c"),
            F.col("deviation_c").cast(DecimalType(7, 2)).alias("deviation_c"),
            "recorded_at",
            "sensor_id",
        )
    )
    return out if limit is None else out.limit(limit)


def overdue_invoices(t: Tables, as_of=T.AS_OF, limit: int | None = 15) -> DataFrame:
    """Invoices stored as OVERDUE, longest past due first."""
    out = (
        t.invoices.where(_c("payment_status") == "OVERDUE")
        .join(t.shipments.select("shipment_id", "reference_number", "customer_id"), "shipment_id")
        .join(t.customers.select("customer_id", "customer_name"), "customer_id")
        .withColumn("days_overdue", F.datediff(F.lit(T.as_date(as_of)), _c("due_date")).cast("int"))
        .orderBy(
            F.col("days_overdue").desc_nulls_first(),
            F.col("amount").desc(),
            F.col("invoice_number").asc(),
            F.col("invoice_id").asc(),
        )
        .select("invoice_number", "reference_number", "customer_name", "amount", "due_date", "days_overdue")
    )
    return out if limit is None else out.limit(limit)


def recent_latest_statuses(t: Tables, limit: int | None = 20) -> DataFrame:
    """Shipments whose latest event is most recent, with that status and the delivery time."""
    out = (
        T.latest_events(t.shipment_status_history)
        .join(t.shipments.select("shipment_id", "reference_number", "actual_delivery_at"), "shipment_id")
        .orderBy(F.col("status_time").desc(), F.col("reference_number").asc_nulls_last(), F.col("shipment_id").asc())
        .select("reference_number", F.col("status").alias("latest_status"), "status_time", "actual_delivery_at")
    )
    return out if limit is None else out.limit(limit)


# --- acceptance metrics ---------------------------------------------------

def table_row_counts(t: Tables) -> DataFrame:
    """Stored rows per table, exact repeats included, by table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in t.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def delivery_snapshot(t: Tables) -> DataFrame:
    counts = t.shipments.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        T.count_where(T.delivered()).alias("delivered_shipments"),
        T.count_where(T.late()).alias("late_deliveries"),
        T.count_where(T.on_time()).alias("_on_time"),
    )
    return counts.select(
        "total_shipments",
        "delivered_shipments",
        "late_deliveries",
        T.pct(_c("_on_time"), _c("delivered_shipments")).alias("on_time_delivery_pct"),
    )


def lifecycle_snapshot(t: Tables, historical_before=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Counts by latest status: cancelled, open non-cancelled, and those booked before the cutoff."""
    latest = T.latest_events(t.shipment_status_history).select("shipment_id", "status")
    joined = latest.join(
        t.shipments.select("shipment_id", "actual_delivery_at", "scheduled_pickup_at"), "shipment_id"
    )
    cancelled = F.coalesce(_c("status") == "CANCELLED", F.lit(False))
    open_ = ~cancelled & _c("actual_delivery_at").isNull()
    return joined.agg(
        T.count_where(cancelled).alias("cancelled_shipments"),
        T.count_where(open_).alias("open_non_cancelled"),
        T.count_where(open_ & (_c("scheduled_pickup_at") < T.instant_lit(historical_before))).alias("historical_open"),
    )


def extreme_on_time_rates(t: Tables) -> DataFrame:
    """Customer and driver groups whose rounded on-time rate is exactly 0 or 100.

    Both groupings are computed as rates, unioned with a tag and counted in
    one final aggregation.
    """
    def rates(df: DataFrame, key: str, tag: str) -> DataFrame:
        per = df.groupBy(key).agg(
            T.count_where(T.on_time()).alias("_on"), T.count_where(T.delivered()).alias("_del")
        )
        return per.select(F.lit(tag).alias("kind"), T.pct(_c("_on"), _c("_del")).alias("rate"))

    both = rates(t.shipments, "customer_id", "customer").unionByName(
        rates(t.shipments.where(T.delivered()), "driver_id", "driver")
    )
    extreme = _c("rate").isin(0, 100)
    return both.agg(
        T.count_where((_c("kind") == "customer") & extreme).alias("extreme_customer_rates"),
        T.count_where((_c("kind") == "driver") & extreme).alias("extreme_driver_rates"),
    )


def status_distribution(t: Tables) -> DataFrame:
    return (
        views.shipment_current_status(t)
        .groupBy("current_status")
        .agg(F.count(F.lit(1)).alias("shipment_count"))
        .orderBy("current_status")
    )


def customer_on_time_range(t: Tables) -> DataFrame:
    return views.customer_delivery_performance(t).agg(
        F.min("on_time_pct").alias("min_on_time_pct"), F.max("on_time_pct").alias("max_on_time_pct")
    )
