"""For dispatchers: how backlogs grow, where vehicles drive empty, and which deliveries are likely to be late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.sources.tables import Tables

#: What a shipment's lateness is learned by.
RISK_KEYS = ("customer_id", "driver_id", "origin_location_id")
#: So many deliveries at the common share of late ones are added to each customer's, driver's and origin's own.
PRIOR_DELIVERIES = 200


def daily_status_counts(t: Tables) -> DataFrame:
    """Shipments in each status at the end of every UTC day, and how many of them came into it on that day.

    A shipment is reduced to its last event of each day. Only changes are added up, per day and status; days
    without changes repeat the count before them, so nothing is stored per shipment and quiet day.
    """
    event = F.struct("status_time", "status_id", "status")
    ends = t.shipment_status_history.groupBy("shipment_id", T.utc_date("status_time").alias("day")).agg(F.max(event).alias("event"))
    ends = ends.join(t.shipments.select("shipment_id"), "shipment_id", "left_semi").select("shipment_id", "day", "event.status")
    before = F.lag("status").over(Window.partitionBy("shipment_id").orderBy("day"))
    moved = ends.withColumn("before", before).withColumn("moved", (~F.col("status").eqNullSafe(F.col("before"))).cast("long"))
    into = F.struct("status", F.col("moved").alias("change"), F.col("moved").alias("entered"))
    out_of = F.struct(F.col("before").alias("status"), (-F.col("moved")).alias("change"), F.lit(0).cast("long").alias("entered"))
    both = F.when(F.col("before").isNull(), F.array(into)).otherwise(F.array(into, out_of))
    changes = moved.select("day", F.inline(both)).groupBy("day", "status")
    changes = changes.agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))

    # from here on there is at most one row per day and status
    in_order = Window.partitionBy("status").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())
    counted = changes.withColumn("last_day", last_day).select(
        F.col("day").alias("since"),
        "status",
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("shipment_count"),
        "entered",
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "last_day").alias("until"),
    )
    days = counted.where("shipment_count > 0").withColumn("day", F.explode(F.sequence("since", "until")))
    entered = F.when(F.col("day") == F.col("since"), F.col("entered")).otherwise(F.lit(0))
    return days.select("day", "status", "shipment_count", entered.cast("long").alias("entered_count"))


def empty_moves(t: Tables) -> DataFrame:
    """Per pair of places: vehicles' moves without freight, their idle time, and the loaded trips that go the same way.

    A vehicle moves empty when it starts a trip after all its earlier ones have ended, at another place than where the
    last of them ended. That last end is found within each day, and carried over from earlier days, so a
    vehicle with very many trips is spread over its days.
    """
    trips = t.shipments.where(F.col("vehicle_id").isNotNull() & (F.col("actual_delivery_at") > F.col("actual_pickup_at")))
    begun = F.struct("shipment_id", F.col("origin_location_id").alias("place"))
    ended = F.struct(F.unix_micros("actual_delivery_at").alias("at"), "shipment_id", F.col("destination_location_id").alias("place"))
    starts = trips.groupBy("vehicle_id", F.unix_micros("actual_pickup_at").alias("start")).agg(
        F.min(begun).alias("begun"), F.max(ended).alias("ended")
    )
    starts = starts.withColumn("day", T.utc_date(F.timestamp_micros("start")))

    def earlier(order: str, *keys: str) -> Column:
        return F.max("ended").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    days = trips.groupBy("vehicle_id", T.utc_date("actual_pickup_at").alias("day")).agg(F.max(ended).alias("ended"))
    days = days.select("vehicle_id", "day", earlier("day", "vehicle_id").alias("days_before"))
    same_day = starts.withColumn("same_day", earlier("start", "vehicle_id", "day"))
    moves = same_day.join(days, ["vehicle_id", "day"]).select(
        "vehicle_id", "start", "begun", F.greatest("same_day", "days_before").alias("last")
    )
    moves = moves.where("last.at < start AND last.place != begun.place").select(
        F.col("last.place").alias("from_location_id"),
        F.col("begun.place").alias("to_location_id"),
        "vehicle_id",
        (F.col("start") - F.col("last.at")).cast("decimal(20,0)").alias("idle"),
    )
    pair = ("from_location_id", "to_location_id")
    per_vehicle = moves.groupBy(*pair, "vehicle_id").agg(F.count(F.lit(1)).alias("moves"), F.sum("idle").alias("idle"))
    per_pair = per_vehicle.groupBy(*pair).agg(
        F.sum("moves").alias("move_count"), F.count(F.lit(1)).alias("vehicle_count"), F.sum("idle").alias("idle")
    )
    loaded = trips.groupBy(F.col("origin_location_id").alias(pair[0]), F.col("destination_location_id").alias(pair[1]))
    return per_pair.join(loaded.agg(F.count(F.lit(1)).alias("loaded")), list(pair), "left").select(
        *pair,
        "move_count",
        "vehicle_count",
        T.round_ratio(F.col("idle"), F.col("move_count") * T.MICROS_PER_HOUR, 2, DecimalType(14, 2)).alias("mean_idle_hours"),
        F.coalesce("loaded", F.lit(0)).alias("loaded_trips"),
    )


def late_delivery_risk(t: Tables, cutoff=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """How likely each delivery scheduled from ``cutoff`` on is to be late, and whether it was.

    Learned from deliveries made before the cutoff: the common share of late ones, and how far each
    customer, driver and origin departs from it. Departures add up as log-odds; those that rest on few
    deliveries count little. Nothing that happened from the cutoff on is looked at.
    """
    at = T.instant_lit(cutoff)
    planned = t.shipments.where(F.col("scheduled_delivery_at").isNotNull())
    past = F.coalesce(F.col("actual_delivery_at") < at, F.lit(False))
    history = planned.where(past).select(*RISK_KEYS, T.late().cast("long").alias("late"))
    common = history.agg(((F.coalesce(F.sum("late"), F.lit(0)) + 1) / (F.count("late") + 2)).alias("share"))

    def log_odds(share: Column) -> Column:
        return F.log(share / (1 - share))

    coming = planned.where(~past & (F.col("scheduled_delivery_at") >= at)).select("shipment_id", *RISK_KEYS, T.late().alias("late"))
    coming = coming.crossJoin(F.broadcast(common)).withColumn("odds", log_odds(F.col("share")))
    for key in RISK_KEYS:
        own = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("late").alias("n_late"), F.count("late").alias("n"))
        share = (F.col("n_late") + PRIOR_DELIVERIES * F.col("share")) / (F.col("n") + PRIOR_DELIVERIES)
        departs = F.coalesce(log_odds(share) - log_odds(F.col("share")), F.lit(0.0))
        coming = coming.join(own, key, "left").withColumn("odds", F.col("odds") + departs).drop("n_late", "n")
    return coming.select("shipment_id", (1 / (1 + F.exp(-F.col("odds")))).alias("late_probability"), "late")
