"""What happened on the way: vehicle use, temperature records and the time spent in each status.

All three follow events in time order within a key (a vehicle, a trip, a shipment). They cut time at UTC days
first, so one key with a large share of all rows is spread over its days, and put the days together afterwards:
depth of overlap adds up over days as it is, gaps and transitions are carried from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.sources.tables import Tables

# Temperatures beyond these bounds are sensor faults.
PLAUSIBLE_C = (-80, 60)
# Activation energy over the gas constant, in kelvin, for the mean kinetic temperature.
ACTIVATION_K = 10_000.0
ZERO_C_IN_K = 273.15


def _micros(instant: Column | str) -> Column:
    return F.unix_micros(instant)


def _hours(micros: Column, kind: DecimalType) -> Column:
    return T.round_ratio(micros, F.lit(T.MICROS_PER_HOUR), 2, kind)


def fleet_utilization(t: Tables, as_of=T.AS_OF) -> DataFrame:
    """Per vehicle and UTC month: trips, hours in use, hours on several trips at once, and utilization.

    A shipment occupies its vehicle from pickup to delivery, or to ``as_of`` while undelivered; later time doesn't
    count. Trips that only touch don't overlap. Shipments without a pickup or a known vehicle, or
    that end no later than they start, are left out.
    """
    now = T.instant_lit(as_of)
    until = F.coalesce("actual_delivery_at", now)
    trips = t.shipments.where(F.col("vehicle_id").isNotNull() & (F.col("actual_pickup_at") < until)).select(
        "vehicle_id", _micros("actual_pickup_at").alias("start"), _micros(F.least(until, now)).alias("end")
    )
    day = F.explode(F.expr(f"sequence(floor(start / {T.MICROS_PER_DAY}), floor((end - 1) / {T.MICROS_PER_DAY}))")).alias("day")
    days = trips.where("start < end").select("*", day)
    midnight = F.col("day") * T.MICROS_PER_DAY
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    first_of_month = F.unix_date(month).cast("bigint") * T.MICROS_PER_DAY
    pieces = days.select(
        "vehicle_id",
        "day",
        F.greatest("start", midnight).alias("start"),
        F.least("end", midnight + T.MICROS_PER_DAY).alias("end"),
        # a trip is counted on its first day in the month
        (midnight <= F.greatest("start", first_of_month)).cast("int").alias("trips"),
    )
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.col("trips")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips")),
    )
    changes = pieces.select("vehicle_id", "day", F.inline(ends)).groupBy("vehicle_id", "day", "at")
    changes = changes.agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
    in_order = Window.partitionBy("vehicle_id", "day").orderBy("at")
    depth = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = changes.withColumns({"depth": depth, "lasts": F.lead("at").over(in_order) - F.col("at"), "month": month})
    busy = lambda least: F.sum(F.when(F.col("depth") >= least, F.col("lasts")).otherwise(0))
    per = swept.groupBy("vehicle_id", "month").agg(F.sum("trips").alias("trip_count"), busy(1).alias("busy"), busy(2).alias("double"))
    month_end = F.least(_micros(T.utc_midnight(F.add_months("month", 1))), _micros(now))
    return per.join(t.vehicles.select("vehicle_id", "unit_number"), "vehicle_id").select(
        "vehicle_id",
        "unit_number",
        "month",
        "trip_count",
        _hours(F.col("busy"), DecimalType(12, 2)).alias("busy_hours"),
        _hours(F.col("double"), DecimalType(12, 2)).alias("double_booked_hours"),
        T.pct(F.col("busy"), month_end - _micros(T.utc_midnight("month"))).alias("utilization_pct"),
    )


def trip_monitoring_record(t: Tables, threshold=T.EXCURSION_THRESHOLD) -> DataFrame:
    """The temperature record of every delivered trip with a target temperature.

    Plausible readings taken from pickup to delivery count, each once however often it was uploaded. The longest gap
    is the longest time without a reading of any sensor, pickup and delivery included. Each day of a trip is summed up by
    its first and last reading and its longest gap; a trip puts its days together in order.
    """
    trips = t.shipments.where(F.col("required_temperature_c").isNotNull() & (F.col("actual_delivery_at") > F.col("actual_pickup_at")))
    trips = trips.select(
        "shipment_id", "reference_number", "required_temperature_c", _micros("actual_pickup_at").alias("start"), _micros("actual_delivery_at").alias("end")
    )
    day = lambda micros: F.floor(micros / F.lit(T.MICROS_PER_DAY)).cast("int")
    readings = t.temperature_readings.where(F.col("temperature_c").between(*PLAUSIBLE_C))
    readings = readings.select("shipment_id", "sensor_id", _micros("recorded_at").alias("at"), "temperature_c").distinct()
    trip_days = trips.drop("reference_number").withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end")))))
    counted = readings.withColumn("day", day(F.col("at"))).join(trip_days, ["shipment_id", "day"]).where("at BETWEEN start AND end")

    gap = F.col("at") - F.lag("at").over(Window.partitionBy("shipment_id", "day").orderBy("at"))
    in_range = T.deviation(F.col("temperature_c"), F.col("required_temperature_c")) <= F.lit(threshold)
    kelvin = F.col("temperature_c").cast("double") + ZERO_C_IN_K
    days = counted.withColumn("gap", gap).groupBy("shipment_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        T.count_where(in_range).alias("in_range"),
        F.sum(F.exp(-ACTIVATION_K / kelvin)).alias("rate"),
        F.struct(F.min("at").alias("first"), F.max("at").alias("last"), F.coalesce(F.max("gap"), F.lit(0)).alias("gap")).alias("span"),
    )
    totals = days.groupBy("shipment_id").agg(
        *(F.sum(c).alias(c) for c in ("n", "in_range", "rate")), F.array_sort(F.collect_list("span")).alias("spans")
    )
    longest = F.aggregate(
        F.coalesce("spans", F.array().cast("array<struct<first:bigint,last:bigint,gap:bigint>>")),
        F.struct(F.col("start").alias("last"), F.lit(0).cast("bigint").alias("gap")),
        lambda past, span: F.struct(span["last"].alias("last"), F.greatest(past["gap"], span["gap"], span["first"] - past["last"]).alias("gap")),
        lambda past: F.greatest(past["gap"], F.col("end") - past["last"]),
    )
    return trips.join(totals, "shipment_id", "left").select(
        "shipment_id",
        "reference_number",
        F.coalesce("n", F.lit(0)).alias("reading_count"),
        _hours(longest, DecimalType(14, 2)).alias("longest_gap_hours"),
        T.pct(F.col("in_range"), F.col("n")).alias("in_range_pct"),
        (-ACTIVATION_K / F.log(F.col("rate") / F.col("n")) - ZERO_C_IN_K).alias("mean_kinetic_c"),
    )


def stage_durations(t: Tables) -> DataFrame:
    """Per pair of consecutive statuses: transitions, mean hours between them, and the hours that 90 % don't exceed.

    Events equal in shipment, status and time count once. The last figure comes from a quantile
    sketch whose rank is off by 0.01 % at most.
    """
    events = t.shipment_status_history.groupBy("shipment_id", "status", "status_time").agg(F.min("status_id").alias("status_id"))
    events = events.withColumn("event", F.struct("status_time", "status_id", "status")).withColumn("day", T.utc_date("status_time"))
    within_day = Window.partitionBy("shipment_id", "day").orderBy("event")
    followed = events.withColumn("next", F.lead("event").over(within_day))
    # the last event of a day is followed by the first one of the shipment's next day with events
    days = events.groupBy("shipment_id", "day").agg(F.min("event").alias("first"), F.max("event").alias("event"))
    next_day = F.lead("first").over(Window.partitionBy("shipment_id").orderBy("day"))
    steps = followed.where("next IS NOT NULL").select("event", "next").unionByName(
        days.select("event", next_day.alias("next")).where("next IS NOT NULL")
    )
    lasted = (_micros("next.status_time") - _micros("event.status_time")).alias("lasted")
    pairs = steps.select(F.col("event.status").alias("from_status"), F.col("next.status").alias("to_status"), lasted)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transition_count"),
        T.round_ratio(F.sum(F.col("lasted").cast("decimal(20,0)")), F.count(F.lit(1)) * T.MICROS_PER_HOUR, 2, DecimalType(14, 2)).alias("mean_hours"),
        (F.percentile_approx("lasted", 0.9, 10_000) / T.MICROS_PER_HOUR).alias("p90_hours"),
    )
