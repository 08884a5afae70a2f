"""The twelve business reports.

Each report is a pure function from the table bundle to a DataFrame. Grouped
reports aggregate shipments *before* joining a dimension (a customer or a
driver), so the join sees one row per group instead of every shipment, and a
dominant customer never concentrates a join partition. Ranks and limits come
after the joins. Ratios and means are exact, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.sources.tables import Tables

D22_2 = DecimalType(22, 2)
D23_2 = DecimalType(23, 2)


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def _delivery_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("shipment_count"),
        T.count_where(T.delivered()).alias("delivered_count"),
        T.count_where(T.late()).alias("late_count"),
        T.count_where(T.on_time()).alias("on_time_count"),
        T.sum_where(T.delivered(), F.col("agreed_revenue")).cast(D22_2).alias("delivered_revenue"),
        T.sum_where(T.delivered(), T.margin()).cast(D23_2).alias("estimated_margin"),
    ]


def delivery_month() -> "F.Column":
    """First day of the UTC month of the actual delivery."""
    return F.trunc(T.utc_date("actual_delivery_at"), "month")


def executive_summary(t: Tables) -> DataFrame:
    """One row: volume, deliveries, on-time rate, delivered revenue and margin."""
    s = t.shipments
    return s.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        T.count_where(T.delivered()).alias("delivered_shipments"),
        T.count_where(F.col("actual_delivery_at").isNull()).alias("open_or_cancelled_shipments"),
        T.count_where(T.on_time()).alias("_on_time"),
        T.sum_where(T.delivered(), F.col("agreed_revenue")).cast(D22_2).alias("delivered_revenue"),
        T.sum_where(T.delivered(), T.margin()).cast(D23_2).alias("estimated_margin"),
    ).select(
        "total_shipments",
        "delivered_shipments",
        "open_or_cancelled_shipments",
        T.pct(F.col("_on_time"), F.col("delivered_shipments")).alias("on_time_delivery_pct"),
        "delivered_revenue",
        "estimated_margin",
    )


def customer_performance(t: Tables, limit: int | None = 15) -> DataFrame:
    """Customers by delivered revenue, with volume, lateness, on-time rate and margin."""
    per_customer = (
        t.shipments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*_delivery_aggs())
    )
    out = per_customer.join(t.customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id",
        "customer_name",
        "shipment_count",
        "delivered_count",
        F.col("late_count").alias("late_delivery_count"),
        T.pct(F.col("on_time_count"), F.col("delivered_count")).alias("on_time_pct"),
        "delivered_revenue",
        "estimated_margin",
    )
    return _limit(out.orderBy(F.col("delivered_revenue").desc_nulls_last(), F.col("customer_id").asc()), limit)


def lane_volume(t: Tables, limit: int | None = 15) -> DataFrame:
    """Busiest directed lanes between known facilities; every shipment counts."""
    lanes = t.shipments.groupBy("origin_location_id", "destination_location_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("weight_kg").alias("_weight"),
        F.count("weight_kg").alias("_weighed"),
        F.sum("agreed_revenue").cast(D22_2).alias("total_revenue"),
        F.sum(T.margin()).cast(D23_2).alias("estimated_margin"),
        T.count_where(T.on_time()).alias("_on_time"),
        T.count_where(T.delivered()).alias("_delivered"),
    )
    label = F.concat(F.col("city"), F.lit(", "), F.col("province_state"))
    origin = t.locations.select(F.col("location_id").alias("origin_location_id"), label.alias("origin"))
    destination = t.locations.select(
        F.col("location_id").alias("destination_location_id"), label.alias("destination")
    )
    out = lanes.join(origin, "origin_location_id").join(destination, "destination_location_id")
    out = out.orderBy(
        F.col("shipment_count").desc(),
        F.col("total_revenue").desc(),
        F.col("origin_location_id").asc(),
        F.col("destination_location_id").asc(),
    ).select(
        "origin",
        "destination",
        "shipment_count",
        T.exact_mean(F.col("_weight"), F.col("_weighed"), 2, DecimalType(14, 2)).alias("average_weight_kg"),
        "total_revenue",
        "estimated_margin",
        T.pct(F.col("_on_time"), F.col("_delivered")).alias("on_time_pct"),
    )
    return _limit(out, limit)


ACTIVE_STATUSES = ("DELAYED", "IN_TRANSIT", "PICKED_UP")


def active_exceptions(t: Tables, as_of=T.AS_OF, limit: int | None = 20) -> DataFrame:
    """Undelivered shipments whose latest status is still in progress, most overdue first."""
    latest = T.latest_events(t.shipment_status_history).where(F.col("status").isin(*ACTIVE_STATUSES))
    open_shipments = t.shipments.where(F.col("actual_delivery_at").isNull()).select(
        "shipment_id", "reference_number", "customer_id", "scheduled_delivery_at"
    )
    hours = T.round_ratio(
        T.hours_between(F.col("scheduled_delivery_at"), T.midnight_lit(as_of)),
        F.lit(T.MICROS_PER_HOUR),
        1,
        DecimalType(12, 1),
    )
    out = (
        open_shipments.join(latest, "shipment_id")
        .join(t.customers.select("customer_id", "customer_name"), "customer_id")
        .select(
            "shipment_id",
            "reference_number",
            "customer_name",
            F.col("status").alias("latest_status"),
            "status_time",
            "scheduled_delivery_at",
            hours.alias("hours_past_scheduled_delivery"),
            "notes",
        )
        .orderBy(
            F.col("hours_past_scheduled_delivery").desc_nulls_first(),
            F.col("reference_number").asc_nulls_last(),
            F.col("shipment_id").asc(),
        )
    )
    return _limit(out, limit).drop("shipment_id")


def monthly_delivery_rollup(t: Tables) -> DataFrame:
    """Delivered shipments, revenue and margin per UTC delivery month."""
    return (
        t.shipments.where(T.delivered())
        .groupBy(delivery_month().alias("delivery_month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_shipments"),
            F.sum("agreed_revenue").cast(D22_2).alias("monthly_revenue"),
            F.sum(T.margin()).cast(D23_2).alias("monthly_margin"),
        )
    )


def monthly_revenue_growth(t: Tables) -> DataFrame:
    """Monthly delivered revenue with growth over the previous month that had deliveries.

    The window runs over the monthly rollup, one row per month, so its single
    partition holds only as many rows as there are months.
    """
    by_month = Window.orderBy("delivery_month")
    monthly = monthly_delivery_rollup(t).withColumn(
        "previous_month_revenue", F.lag("monthly_revenue").over(by_month)
    )
    growth = T.round_ratio(
        (T.cents(F.col("monthly_revenue")) - T.cents(F.col("previous_month_revenue"))) * 100,
        T.cents(F.col("previous_month_revenue")),
        2,
        DecimalType(18, 2),
    )
    return monthly.select(
        "delivery_month",
        "delivered_shipments",
        "monthly_revenue",
        "monthly_margin",
        "previous_month_revenue",
        growth.alias("revenue_growth_pct"),
    ).orderBy("delivery_month")


def rolling_monthly_trend(t: Tables, months: int = 3) -> DataFrame:
    """Monthly deliveries and revenue with means over this and up to two earlier month rows."""
    frame = Window.orderBy("delivery_month").rowsBetween(-(months - 1), 0)
    monthly = monthly_delivery_rollup(t).select(
        "delivery_month",
        "delivered_shipments",
        "monthly_revenue",
        F.sum("delivered_shipments").over(frame).alias("_ship_sum"),
        F.sum("monthly_revenue").over(frame).alias("_rev_sum"),
        F.count(F.lit(1)).over(frame).alias("_n"),
    )
    return monthly.select(
        "delivery_month",
        "delivered_shipments",
        "monthly_revenue",
        T.round_ratio(F.col("_ship_sum"), F.col("_n"), 2, DecimalType(20, 2)).alias(
            f"rolling_{months}_month_shipments"
        ),
        T.exact_mean(F.col("_rev_sum"), F.col("_n"), 2, D22_2).alias(f"rolling_{months}_month_revenue"),
    ).orderBy("delivery_month")


def top_customers_by_month(t: Tables, top: int = 3, limit: int | None = 36) -> DataFrame:
    """The customers with the top dense ranks of delivered revenue in each month, ties kept."""
    per = (
        t.shipments.where(T.delivered() & F.col("customer_id").isNotNull())
        .groupBy(delivery_month().alias("delivery_month"), "customer_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_shipments"),
            F.sum("agreed_revenue").cast(D22_2).alias("monthly_revenue"),
        )
        .join(t.customers.select("customer_id", "customer_name"), "customer_id")
    )
    rank = F.dense_rank().over(Window.partitionBy("delivery_month").orderBy(F.col("monthly_revenue").desc()))
    out = (
        per.withColumn("revenue_rank", rank)
        .where(F.col("revenue_rank") <= top)
        .select(
            "delivery_month",
            "revenue_rank",
            "customer_id",
            "customer_name",
            "delivered_shipments",
            "monthly_revenue",
        )
        .orderBy(F.col("delivery_month").desc(), "revenue_rank", "customer_id")
    )
    return _limit(out, limit)


def driver_ranking(t: Tables, limit: int | None = 15) -> DataFrame:
    """Drivers ranked by rounded on-time rate, then volume, with transit time and revenue."""
    transit = T.hours_between(F.col("actual_pickup_at"), F.col("actual_delivery_at"))
    per = (
        t.shipments.where(T.delivered() & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_shipments"),
            T.count_where(T.on_time()).alias("on_time_deliveries"),
            F.sum(transit).alias("_transit_us"),
            F.count(transit).alias("_timed"),
            F.sum("agreed_revenue").cast(D22_2).alias("delivered_revenue"),
        )
        .join(t.drivers.select("driver_id", "first_name", "last_name"), "driver_id")
        .select(
            "driver_id",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("driver_name"),
            "delivered_shipments",
            "on_time_deliveries",
            T.pct(F.col("on_time_deliveries"), F.col("delivered_shipments")).alias("on_time_pct"),
            T.round_ratio(
                F.col("_transit_us"), F.col("_timed") * F.lit(T.MICROS_PER_HOUR), 2, DecimalType(16, 2)
            ).alias("average_transit_hours"),
            "delivered_revenue",
        )
    )
    order = [F.col("on_time_pct").desc_nulls_last(), F.col("delivered_shipments").desc(), F.col("driver_id").asc()]
    top = _limit(per.orderBy(*order), limit)
    ranked = top.withColumn("performance_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "performance_rank",
        "driver_id",
        "driver_name",
        "delivered_shipments",
        "on_time_deliveries",
        "on_time_pct",
        "average_transit_hours",
        "delivered_revenue",
    ).orderBy("performance_rank")


def worst_temperature_excursions(t: Tables, threshold=T.EXCURSION_THRESHOLD, limit: int | None = 20) -> DataFrame:
    """Shipments with at least one excursion, largest deviation first."""
    carried = ("reference_number", "customer_id", "cargo_type", "required_temperature_c")
    stats = T.reading_stats(t.temperature_readings, t.shipments, threshold, carried).where(
        F.col("excursion_readings") > 0
    )
    out = (
        stats
        .join(t.customers.select("customer_id", "customer_name"), "customer_id")
        .orderBy(
            F.col("max_deviation_c").desc(),
            F.col("excursion_readings").desc(),
            F.col("reference_number").asc_nulls_last(),
            F.col("shipment_id").asc(),
        )
        .select(
            "reference_number",
            "customer_name",
            "cargo_type",
            F.col("required_temperature_c").alias("target_temperature_c"),
            F.col("total_readings").cast("bigint").alias("total_readings"),
            "excursion_readings",
            F.col("max_deviation_c").cast(DecimalType(7, 2)).alias("maximum_deviation_c"),
            "min_temperature_c",
            "max_temperature_c",
        )
        .withColumnRenamed("min_temperature_c", "minimum_temperature_c")
        .withColumnRenamed("max_temperature_c", "maximum_temperature_c")
    )
    return _limit(out, limit)


# Receivables aging buckets, in report order.
AGING_BUCKETS = ("PAID", "CURRENT", "1-30 DAYS", "31-60 DAYS", "61-90 DAYS", "90+ DAYS")


def aging_bucket(as_of=T.AS_OF) -> "F.Column":
    """First match of: paid, not yet due, 1-30, 31-60, 61-90 days past due, else 90+."""
    as_of_date = F.lit(T.as_date(as_of))
    days = F.datediff(as_of_date, F.col("due_date"))
    return (
        F.when(F.col("payment_status") == "PAID", "PAID")
        .when(F.col("due_date") >= as_of_date, "CURRENT")
        .when(days.between(1, 30), "1-30 DAYS")
        .when(days.between(31, 60), "31-60 DAYS")
        .when(days.between(61, 90), "61-90 DAYS")
        .otherwise("90+ DAYS")
    )


def receivables_aging(t: Tables, as_of=T.AS_OF) -> DataFrame:
    """Invoice count, total and mean amount per non-empty aging bucket."""
    order = F.array_position(F.array(*[F.lit(b) for b in AGING_BUCKETS]), F.col("aging_bucket"))
    return (
        t.invoices.select(aging_bucket(as_of).alias("aging_bucket"), "amount")
        .groupBy("aging_bucket")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum("amount").cast(D22_2).alias("total_amount"),
            F.count("amount").alias("_priced"),
        )
        .orderBy(order)
        .select(
            "aging_bucket",
            "invoice_count",
            "total_amount",
            T.exact_mean(F.col("total_amount"), F.col("_priced"), 2, DecimalType(16, 2)).alias(
                "average_invoice_amount"
            ),
        )
    )


def above_average_customers(t: Tables, limit: int | None = 20) -> DataFrame:
    """Customers whose delivered revenue is above the exact mean over customers with deliveries.

    The mean comes from an uncorrelated scalar subquery over the per-customer
    rollup, evaluated once and used as a literal, so no join is needed.
    """
    per = (
        t.shipments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            T.count_where(T.delivered()).alias("delivered_shipments"),
            T.sum_where(T.delivered(), F.col("agreed_revenue")).cast(D22_2).alias("lifetime_revenue"),
        )
        .join(t.customers.select("customer_id", "customer_name"), "customer_id")
    )
    stats = per.agg(
        F.struct(F.sum(T.cents(F.col("lifetime_revenue"))).alias("total"), F.count("lifetime_revenue").alias("n"))
    ).scalar()
    with_mean = per.withColumn("_total", stats["total"]).withColumn("_n", stats["n"])
    above = T._int38(T.cents(F.col("lifetime_revenue")) * F.col("_n")) - T._int38(F.col("_total"))
    out = (
        with_mean.withColumn("_above", above)
        .where(F.col("_above") > 0)
        .select(
            "customer_id",
            "customer_name",
            "delivered_shipments",
            "lifetime_revenue",
            T.round_ratio(F.col("_above"), T._int38(F.col("_n")) * 100, 2, D23_2).alias("revenue_above_average"),
        )
        .orderBy(F.col("lifetime_revenue").desc(), F.col("customer_id").asc())
    )
    return _limit(out, limit)


def exception_severity_report(t: Tables, threshold=T.EXCURSION_THRESHOLD, limit: int | None = 25) -> DataFrame:
    """Shipments scored by lateness, excursions, overdue payment and open delays.

    All per-shipment inputs (latest event, reading totals, invoices) are keyed
    by shipment_id, so they join on one partitioning; the customer join comes
    after the score filter, when few rows are left.
    """
    latest = T.latest_events(t.shipment_status_history).select(
        "shipment_id", F.col("status").alias("latest_status")
    )
    stats = T.reading_stats(t.temperature_readings, t.shipments, threshold).select(
        "shipment_id", "excursion_readings", "max_deviation_c"
    )
    invoices = t.invoices.select("shipment_id", "invoice_id", "payment_status")
    base = t.shipments.select(
        "shipment_id",
        "reference_number",
        "customer_id",
        "scheduled_delivery_at",
        "actual_delivery_at",
    )
    excursions = F.coalesce(F.col("excursion_readings"), F.lit(0)).cast("bigint")
    score = (
        F.when(T.late(), 3).otherwise(0)
        + F.when(excursions > 0, 4).otherwise(0)
        + F.when(F.col("payment_status") == "OVERDUE", 2).otherwise(0)
        + F.when((F.col("latest_status") == "DELAYED") & F.col("actual_delivery_at").isNull(), 2).otherwise(0)
    )
    scored = (
        base.join(latest, "shipment_id")
        .join(stats, "shipment_id", "left")
        .join(invoices, "shipment_id", "left")
        .select(
            "shipment_id",
            "invoice_id",
            "reference_number",
            "customer_id",
            "latest_status",
            excursions.alias("temperature_excursions"),
            F.coalesce(F.col("max_deviation_c"), F.lit(0)).cast(DecimalType(7, 2)).alias("max_temp_deviation_c"),
            "payment_status",
            score.cast("int").alias("severity_score"),
        )
        .where(F.col("severity_score") > 0)
    )
    out = scored.join(t.customers.select("customer_id", "customer_name"), "customer_id").orderBy(
        F.col("severity_score").desc(),
        F.col("reference_number").asc_nulls_last(),
        F.col("shipment_id").asc(),
        F.col("invoice_id").asc_nulls_first(),
    )
    return _limit(out, limit).select(
        "reference_number",
        "customer_name",
        "latest_status",
        "temperature_excursions",
        "max_temp_deviation_c",
        "payment_status",
        "severity_score",
    )


REPORTS = {
    "executive_summary": executive_summary,
    "customer_performance": customer_performance,
    "lane_volume": lane_volume,
    "active_exceptions": active_exceptions,
    "monthly_revenue_growth": monthly_revenue_growth,
    "rolling_monthly_trend": rolling_monthly_trend,
    "top_customers_by_month": top_customers_by_month,
    "driver_ranking": driver_ranking,
    "worst_temperature_excursions": worst_temperature_excursions,
    "receivables_aging": receivables_aging,
    "above_average_customers": above_average_customers,
    "exception_severity_report": exception_severity_report,
}
