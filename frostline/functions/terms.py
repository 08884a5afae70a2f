"""Business terms and exact arithmetic, as reusable Column expressions.

Every report defines "delivered", "on time", "late", the latest event and a
reading's deviation the same way, so they are written once here.

Ratios and means are rounded half away from zero from their *exact* value.
Spark's decimal division rounds the quotient to a limited scale first, and
``avg`` of a decimal keeps only a few extra places, so rounding those again can
be off by one unit in the last place (e.g. a true mean of 0.00499975 would
round to 0.01). ``round_ratio`` instead works on whole numbers: it divides
exactly-scaled integers and corrects the quotient with integer comparisons,
all as JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT38 = DecimalType(38, 0)

# Default reporting date: the day the tables were captured.
AS_OF = dt.date(2026, 7, 16)
# Temperature deviation (degrees C) above which a reading is an excursion.
EXCURSION_THRESHOLD = Decimal("3")

MICROS_PER_HOUR = 3_600_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value) -> dt.datetime:
    """A UTC instant from a date, datetime or ISO text (naive values are UTC)."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).replace("Z", "+00:00")
        ts = dt.datetime.fromisoformat(text) if "T" in text or " " in text or ":" in text else dt.datetime.fromisoformat(text + "T00:00:00")
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def instant_lit(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    ts = as_instant(value)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def midnight_lit(day) -> Column:
    return instant_lit(as_date(day))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day) -> Column:
    """00:00 UTC of a date, whatever the session time zone."""
    column = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(column).cast("long") * F.lit(MICROS_PER_DAY))


# --- delivery terms -------------------------------------------------------

def delivered() -> Column:
    return F.col("actual_delivery_at").isNotNull()


def on_time() -> Column:
    """Delivered no later than scheduled; NULL (not on time) without a schedule."""
    return F.col("actual_delivery_at") <= F.col("scheduled_delivery_at")


def late() -> Column:
    return F.col("actual_delivery_at") > F.col("scheduled_delivery_at")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is TRUE (NULL counts as not)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` is TRUE; NULL when none."""
    return F.sum(F.when(cond, value))


def margin() -> Column:
    return F.col("agreed_revenue") - F.col("estimated_cost")


# --- exact rounding -------------------------------------------------------

def _int38(c: Column) -> Column:
    return c.cast(INT38)


def _round_units(numerator: Column, denominator: Column) -> Column:
    """round_half_away_from_zero(numerator / denominator) for whole numbers.

    Both inputs are whole numbers (any sign); the result is a decimal(38,0).
    NULL when the denominator is NULL or zero.
    """
    a = _int38(numerator)
    b = _int38(denominator)
    negative = (a < 0) != (b < 0)
    m = _int38(F.abs(a))
    d = _int38(F.abs(b))
    twice = _int38(m * 2 + d)
    div2 = _int38(d * 2)
    q0 = _int38(F.floor(twice / div2))
    q = _int38(
        q0
        - F.when(_int38(q0 * div2) > twice, F.lit(1)).otherwise(F.lit(0))
        + F.when(_int38((q0 + 1) * div2) <= twice, F.lit(1)).otherwise(F.lit(0))
    )
    signed = F.when(negative, -q).otherwise(q)
    return F.when(b.isNull() | (b == 0), F.lit(None).cast(INT38)).otherwise(signed)


def round_ratio(numerator: Column, denominator: Column, scale: int, out: DecimalType) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``scale``.

    ``numerator`` and ``denominator`` must be exact whole numbers; scale the
    inputs first (e.g. pass cents, not currency).
    """
    units = _round_units(_int38(numerator) * (10 ** scale), denominator)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (_int38(units) * step).cast(out)


def cents(money: Column, scale: int = 2) -> Column:
    """A decimal amount with ``scale`` places as a whole number of its units."""
    return _int38(money * (10 ** scale))


def pct(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole to 2 places, NULL when ``whole`` is 0; as decimal(5,2)."""
    return round_ratio(_int38(part) * 100, whole, 2, DecimalType(5, 2))


def exact_mean(total: Column, count: Column, total_scale: int, out: DecimalType, scale: int = 2) -> Column:
    """Exact ``total / count`` for a total with ``total_scale`` places, rounded to ``scale``."""
    return round_ratio(cents(total, total_scale), _int38(count) * (10 ** total_scale), scale, out)


def hours_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (a decimal(38,0))."""
    return _int38(F.unix_micros(end)) - _int38(F.unix_micros(start))


# --- lifecycle events -----------------------------------------------------

def latest_events(history: DataFrame) -> DataFrame:
    """The latest event of every shipment in ``history``.

    Latest means greatest ``status_time``, ties broken by greatest
    ``status_id``. Written as a per-shipment ``max`` of a struct rather than a
    window so that each partition first reduces its events to one per
    shipment (partial aggregation); a shipment with a huge event log then
    costs one row per partition in the shuffle, not its whole log in one task.
    Exact repeated rows carry identical values, so they never change the result.

    Columns: shipment_id, status, status_time, status_id, notes.
    """
    latest = F.max(F.struct("status_time", "status_id", "status", "notes")).alias("e")
    return (
        history.select("shipment_id", "status_time", "status_id", "status", "notes")
        .groupBy("shipment_id")
        .agg(latest)
        .select(
            "shipment_id",
            F.col("e.status").alias("status"),
            F.col("e.status_time").alias("status_time"),
            F.col("e.status_id").alias("status_id"),
            F.col("e.notes").alias("notes"),
        )
    )


# --- temperature readings -------------------------------------------------

def distinct_readings(readings: DataFrame, *cols: str) -> DataFrame:
    """One row per ``reading_id``: exact repeated rows (same id) count once.

    Copies share every value, so grouping by the id plus the wanted columns
    both removes them and keeps the shuffle keyed by the unique-ish id, which
    spreads a shipment's readings over all partitions.
    """
    keep = ["reading_id", *[c for c in cols if c != "reading_id"]]
    return readings.select(*keep).distinct()


def deviation(temperature: Column, target: Column) -> Column:
    return F.abs(temperature - target)


def reading_histogram(readings: DataFrame) -> DataFrame:
    """Distinct readings per (shipment, temperature): count and latest instant.

    Two steps, both safe when one shipment, or one shipment at one constant
    temperature, holds a third of all readings: copies are dropped by a
    shuffle keyed by the whole reading (spread by its near-unique id), and the
    counts then combine within each partition before their own shuffle, so a
    hot (shipment, temperature) group costs one row per partition.
    """
    return (
        distinct_readings(readings, "shipment_id", "temperature_c", "recorded_at")
        .groupBy("shipment_id", "temperature_c")
        .agg(F.count(F.lit(1)).alias("n"), F.max("recorded_at").alias("last_at"))
    )


def reading_stats(
    readings: DataFrame, shipments: DataFrame, threshold=EXCURSION_THRESHOLD, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per known shipment with readings: totals, excursions and extremes.

    Readings are reduced to the per-shipment temperature histogram first, so
    the join with shipment targets sees at most one row per distinct
    temperature of a shipment. Every reading with the same temperature has the
    same deviation, so counting over the histogram is exact. ``carry`` names
    further shipment columns to keep, saving a second join with shipments.

    Columns: shipment_id, the carried columns, total_readings,
    excursion_readings, max_deviation_c (NULL without target),
    min_temperature_c, max_temperature_c, last_recorded_at.
    """
    keep = ["shipment_id", *[c for c in carry if c != "required_temperature_c"]]
    targets = shipments.select(*keep, "required_temperature_c")
    dev = deviation(F.col("temperature_c"), F.col("required_temperature_c"))
    group = [*keep, *(["required_temperature_c"] if "required_temperature_c" in carry else [])]
    return (
        reading_histogram(readings)
        .join(targets, "shipment_id")
        .groupBy(*group)
        .agg(
            F.sum("n").alias("total_readings"),
            F.coalesce(F.sum(F.when(dev > F.lit(threshold), F.col("n"))), F.lit(0)).cast("bigint").alias(
                "excursion_readings"
            ),
            F.max(dev).alias("max_deviation_c"),
            F.min("temperature_c").alias("min_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.max("last_at").alias("last_recorded_at"),
        )
    )
