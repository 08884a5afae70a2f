"""Runnable jobs: each takes a session and the folder holding the eight tables.

Every function here has the signature ``(spark, tables_path, ...) -> DataFrame``
and reads ``<tables_path>/<table>.parquet`` under the declared schemas. Report
and check jobs return lazy DataFrames. Jobs that write (layouts, store
versions, snapshots, migrations, deletes) write under ``out`` when given, or
else under a new folder in the session's shared checkpoint location, and
return what they wrote, read back.

Run one from the command line::

    python -m frostline.plans.jobs executive_summary --tables /data/freight
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import terms as T
from frostline.operators import billing, derive, dispatch, integrity, mart, operations, quality, reports, sensors, sequence, trips, views
from frostline.plans import archive, catalog, corrections, customer_records, layouts, quarantine, reporting_tables, snapshots, store
from frostline.session import checkpoint_root, get_session, scratch_path
from frostline.sources.schema import DEFAULT_SOURCE_SYSTEM, SOURCE_SYSTEMS, TABLES
from frostline.sources.tables import Tables, check_stored_types, load_raw_tables, load_tables, read_raw


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the session's shared folder.

    Used where a job must both decide on a result (is it empty?) and return
    it: the validators then run once, and the returned rows survive the loss
    of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _write_all(outputs: dict[str, tuple[DataFrame, str]], workers: int = 4) -> None:
    """Write independent results concurrently: each is its own Spark job, and
    the scheduler runs their stages side by side on the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [
            pool.submit(lambda df=df, path=path: df.write.mode("errorifexists").parquet(path))
            for df, path in outputs.values()
        ]
        for future in futures:
            future.result()


def _job(operator):
    """The job that runs ``operator`` on the tables of a folder, with the operator's own parameters."""

    def job(spark, path, **options):
        return operator(load_tables(spark, path), **options)

    first, *rest = inspect.signature(operator).parameters.values()
    given = [inspect.Parameter(name, first.kind) for name in ("spark", "path")]
    job.__name__, job.__doc__, job.__signature__ = operator.__name__, operator.__doc__, inspect.Signature(given + rest)
    return job


# --- business reports -----------------------------------------------------

executive_summary = _job(reports.executive_summary)
customer_performance = _job(reports.customer_performance)
lane_volume = _job(reports.lane_volume)
active_exceptions = _job(reports.active_exceptions)
monthly_revenue_growth = _job(reports.monthly_revenue_growth)
rolling_monthly_trend = _job(reports.rolling_monthly_trend)
top_customers_by_month = _job(reports.top_customers_by_month)
driver_ranking = _job(reports.driver_ranking)
worst_temperature_excursions = _job(reports.worst_temperature_excursions)
receivables_aging = _job(reports.receivables_aging)
above_average_customers = _job(reports.above_average_customers)
exception_severity_report = _job(reports.exception_severity_report)


# --- views and worklists --------------------------------------------------

shipment_current_status = _job(views.shipment_current_status)
customer_delivery_performance = _job(views.customer_delivery_performance)
invoice_aging = _job(views.invoice_aging)
latest_status_count = _job(views.latest_status_count)
oldest_open_shipments = _job(views.oldest_open_shipments)
oldest_outstanding_invoices = _job(views.oldest_outstanding_invoices)
customer_delivery_slice = _job(views.customer_delivery_slice)


# --- operational monitoring -----------------------------------------------

lane_monthly_performance = _job(operations.lane_monthly_performance)
event_arrival_lag = _job(operations.event_arrival_lag)
excursion_episodes = _job(operations.excursion_episodes)
fleet_utilization = _job(trips.fleet_utilization)
trip_monitoring_record = _job(trips.trip_monitoring_record)
stage_durations = _job(trips.stage_durations)
daily_status_counts = _job(dispatch.daily_status_counts)
empty_moves = _job(dispatch.empty_moves)
late_delivery_risk = _job(dispatch.late_delivery_risk)
sensor_agreement = _job(sensors.sensor_agreement)
receivables_rollforward = _job(billing.receivables_rollforward)


def build_shipment_mart(spark, path, out=None):
    """Write one wide row per shipment for BI tools; returns the table."""
    target = f"{_out(spark, out, 'mart')}/shipment_mart.parquet"
    store.write_table(mart.shipment_mart(load_tables(spark, path)), target)
    return spark.read.parquet(target)


# --- acceptance metrics ---------------------------------------------------

table_row_counts = _job(quality.table_row_counts)
delivery_snapshot = _job(quality.delivery_snapshot)
lifecycle_snapshot = _job(quality.lifecycle_snapshot)
extreme_on_time_rates = _job(quality.extreme_on_time_rates)
status_distribution = _job(quality.status_distribution)
customer_on_time_range = _job(quality.customer_on_time_range)


# --- structural checks ----------------------------------------------------

dq_missing_required = _job(quality.dq_missing_required)
dq_duplicate_references = _job(quality.dq_duplicate_references)
dq_broken_foreign_keys = _job(quality.dq_broken_foreign_keys)
dq_same_origin_destination = _job(quality.dq_same_origin_destination)
dq_invalid_timelines = _job(quality.dq_invalid_timelines)
dq_missing_history = _job(quality.dq_missing_history)
dq_delivered_mismatch = _job(quality.dq_delivered_mismatch)
dq_cancelled_with_activity = _job(quality.dq_cancelled_with_activity)
dq_missing_readings = _job(quality.dq_missing_readings)
dq_dry_goods_readings = _job(quality.dq_dry_goods_readings)
dq_duplicate_readings = _job(quality.dq_duplicate_readings)
dq_missing_invoices = _job(quality.dq_missing_invoices)
dq_undelivered_invoices = _job(quality.dq_undelivered_invoices)
dq_invoice_amount_mismatch = _job(quality.dq_invoice_amount_mismatch)
dq_payment_mismatch = _job(quality.dq_payment_mismatch)
structural_quality_report = _job(quality.structural_quality_report)


def quality_gate(spark, path):
    """The gate row; :func:`enforce_quality_gate` is the variant that fails the job."""
    return quality.quality_gate(quality.structural_quality_report(load_tables(spark, path)))


def enforce_quality_gate(spark, path):
    gate = quality_gate(spark, path).cache()
    quality.enforce_quality_gate(gate)
    return gate


# --- operational exceptions -----------------------------------------------

late_delivery_count = _job(quality.late_delivery_count)
unassigned_count = _job(quality.unassigned_count)
excursion_reading_count = _job(quality.excursion_reading_count)
excursion_shipment_count = _job(quality.excursion_shipment_count)
overdue_invoice_count = _job(quality.overdue_invoice_count)
outstanding_invoice_count = _job(quality.outstanding_invoice_count)
operational_exception_summary = _job(quality.operational_exception_summary)
excursion_readings = _job(quality.excursion_readings)
overdue_invoices = _job(quality.overdue_invoices)
recent_latest_statuses = _job(quality.recent_latest_statuses)


# --- integrity --------------------------------------------------------------

validate_not_null = _job(integrity.validate_not_null)
validate_checks = _job(integrity.validate_checks)
validate_unique = _job(integrity.validate_unique)
validate_foreign_keys = _job(integrity.validate_foreign_keys)


def conform_types(spark, path):
    """Type and length problems of the tables as stored (read with their file types)."""
    return integrity.conform_types(load_raw_tables(spark, path))


def assign_sequence(spark, path):
    return sequence.sequence_history(load_tables(spark, path).shipment_status_history)


def delete_restrict(spark, path, parent="customers", ids=None, out=None):
    """Blockers of deleting ``ids`` from ``parent``; with none, the delete is written.

    The delete is all or nothing: any blocker refuses it and nothing is written.
    """
    if parent in ("drivers", "vehicles"):
        raise ValueError(f"deleting {parent} clears references to them; use delete_set_null")
    t = load_tables(spark, path)
    blockers = _materialized(integrity.delete_restrict(t, parent, ids))
    if parent == "shipments" and blockers.isEmpty():
        remaining = integrity.delete_cascade(t, ids)[1]
        if remaining is not None:
            store.publish_version(spark, _out(spark, out, "delete-restrict"), remaining)
        return blockers
    if blockers.isEmpty():
        if ids is None:
            ids = t.get(parent).where(F.col("active") == F.lit(False)).select(TABLES[parent].key)
        kept = integrity.remove_rows(t.get(parent), TABLES[parent].key, ids)
        store.publish_version(spark, _out(spark, out, "delete-restrict"), {parent: kept})
    return blockers


def delete_set_null(spark, path, table="drivers", ids=None, out=None):
    """Remove drivers or vehicles, clear references to them, write both tables."""
    t = load_tables(spark, path)
    cleared, dim, shipments = integrity.delete_set_null(t, table, ids)
    store.publish_version(spark, _out(spark, out, "delete-set-null"), {table: dim, "shipments": shipments})
    return cleared


def delete_cascade(spark, path, ids=None, out=None):
    """Delete shipments with their events and readings, unless invoiced; write the result."""
    t = load_tables(spark, path)
    counts, remaining = integrity.delete_cascade(t, ids)
    counts = counts.cache()
    if remaining is not None:
        store.publish_version(spark, _out(spark, out, "delete-cascade"), remaining)
    return counts


# --- migration --------------------------------------------------------------

def migrate_source_system(shipments: DataFrame) -> DataFrame:
    """shipments with source_system present and backfilled; other columns unchanged."""
    if "source_system" not in shipments.columns:
        return shipments.withColumn("source_system", F.lit(DEFAULT_SOURCE_SYSTEM))
    return shipments.withColumn("source_system", F.coalesce(F.col("source_system"), F.lit(DEFAULT_SOURCE_SYSTEM)))


def source_system_report(migrated: DataFrame) -> DataFrame:
    return migrated.select(
        "shipment_id", "source_system", F.col("source_system").isin(*SOURCE_SYSTEMS).alias("valid")
    )


def add_source_system(spark, path, out=None):
    """Migrate shipments: ensure and backfill source_system; write only if every value is allowed."""
    shipments = read_raw(spark, path, "shipments")
    migrated = migrate_source_system(shipments)
    report = source_system_report(migrated)
    if report.where(~F.col("valid")).isEmpty():
        migrated.write.mode("errorifexists").parquet(f"{_out(spark, out, 'migration')}/shipments.parquet")
    return report


# --- derivations ------------------------------------------------------------

def derive_status_events(spark, path):
    return derive.derive_status_events(load_tables(spark, path).shipments)


def derive_temperature_readings(spark, path):
    return derive.derive_temperature_readings(load_tables(spark, path).shipments)


def derive_invoices(spark, path):
    return derive.derive_invoices(load_tables(spark, path).shipments)


# --- layouts ----------------------------------------------------------------

def _layout(spark, path, name, out):
    return layouts.write_layout(load_tables(spark, path), name, f"{_out(spark, out, name)}/{name}.parquet")


def layout_status_history(spark, path, out=None):
    return _layout(spark, path, "layout_status_history", out)


def layout_open_shipments(spark, path, out=None):
    return _layout(spark, path, "layout_open_shipments", out)


def layout_outstanding_invoices(spark, path, out=None):
    return _layout(spark, path, "layout_outstanding_invoices", out)


def layout_customer_deliveries(spark, path, out=None):
    return _layout(spark, path, "layout_customer_deliveries", out)


# --- store ------------------------------------------------------------------

def conformed_tables(raw: Tables, now: dt.datetime) -> dict[str, DataFrame]:
    """Defaults for omitted columns, source_system migration, then declared types."""
    frames = {}
    for name, df in raw.items():
        table = TABLES[name]
        filled = integrity.apply_defaults(df, table, now)
        if name == "shipments":
            filled = migrate_source_system(filled)
        frames[name] = integrity.conform(filled, table)
    return frames


def _row_counts(frames: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def build_validated_store(spark, path, out=None, now=T.AS_OF, as_of=T.AS_OF):
    """Conform, default, migrate and validate the eight tables; publish only when clean.

    Returns the violations (empty when a new version was published). When
    clean, the version is committed after all eight tables are written, then
    the four access layouts are written and the three views published over it.
    ``now`` fills an omitted ``created_at``; it isn't the clock, so that a second run writes the same tables.
    """
    raw = load_raw_tables(spark, path)
    frames = conformed_tables(raw, now)
    violations = _materialized(integrity.validate_all(Tables(**frames)))
    if violations.isEmpty():
        if not integrity.conform_types(raw).isEmpty():
            raise ValueError("some stored values do not fit their declared types; conform_types lists them")
        root = _out(spark, out, "store")
        manifest = store.publish_version(spark, root, frames)
        published = store.read_store(spark, root, manifest)
        layout_root = f"{root}/layouts/{manifest['version']}"
        layouts.write_all_layouts(published, layout_root)
        catalog.publish_store_views(spark, manifest, as_of)
    return violations


def append_validated_batch(
    spark,
    path,
    table="shipment_status_history",
    cutoff=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
    out=None,
):
    """Append the rows created at or after ``cutoff`` to a store holding the earlier rows.

    The batch is checked within itself and against stored keys and full
    parent tables; any violation rejects all of it. A rerun finds the batch
    already appended and appends nothing.
    """
    t = load_tables(spark, path)
    df = t.get(table)
    before = F.coalesce(F.col("created_at") < T.instant_lit(cutoff), F.lit(False))
    stored, batch = df.where(before), df.where(~before)
    root = _out(spark, out, "append")
    if store.current_manifest(spark, root) is None:
        store.publish_version(spark, root, {table: stored})
    return append_batch(spark, t, root, table, batch)


def append_batch(spark: SparkSession, t: Tables, root: str, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to the store under ``root`` unless it breaks a rule; returns what it breaks.

    ``t`` has the parent tables. The reporting views then show the new rows. A batch that was appended before is
    recognised and breaks nothing.
    """
    manifest = store.current_manifest(spark, root)
    if store.is_appended(manifest, table, store.batch_folder(spark, root, table, batch)):
        return integrity._empty_violations(spark)
    violations = _materialized(validate_batch(t, table, batch, store.read_store_table(spark, manifest, table)))
    if violations.isEmpty():
        store.append_batch(spark, root, table, batch)
        catalog.publish_store_views(spark, store.current_manifest(spark, root))
    return violations


def refresh_reporting_tables(spark, path, cutoff=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), as_of=T.AS_OF, out=None):
    """Bring the stored reporting views up to date with the rows created at or after ``cutoff``.

    On the first run the views are stored as they were at the cutoff. Rows that an earlier run took in change nothing,
    so a scheduled run can start from any time before the last one.
    """
    t = load_tables(spark, path)
    root = _out(spark, out, "reporting")
    before = F.coalesce(F.col("created_at") < T.instant_lit(cutoff), F.lit(False))
    if store.current_manifest(spark, root) is None:
        earlier = Tables(**{name: df.where(before) for name, df in t.items()})
        reporting_tables.refresh(spark, root, earlier, earlier, as_of)
    return reporting_tables.refresh(spark, root, t, Tables(**{name: df.where(~before) for name, df in t.items()}), as_of)


def load_with_quarantine(spark, path, out=None):
    """Store every row that keeps the schema's rules and set the others aside; one row per row set aside."""
    root = _out(spark, out, "quarantine")
    manifest = quarantine.load(spark, root, load_raw_tables(spark, path))
    catalog.publish_store_views(spark, manifest)
    return quarantine.report(spark, manifest)


def archive_old_readings(spark, path, cutoff=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), out=None):
    """Move the readings of trips closed before ``cutoff`` into an archive; returns its daily summary.

    The first run takes the readings from ``path``, later ones from the live table in the store, where new readings arrive.
    """
    t = load_tables(spark, path)
    return archive.archive_readings(spark, _out(spark, out, "archive"), t.shipments, t.temperature_readings, cutoff)


def issue_missing_invoices(spark, path, as_of=T.AS_OF, out=None):
    """Bill every delivered shipment that has no invoice; returns the new invoices."""
    return corrections.issue_missing_invoices(spark, _out(spark, out, "invoicing"), load_tables(spark, path), as_of)


def unify_locations(spark, path, out=None):
    """Merge facilities with one address and point their shipments to the one that stays; one row per removed facility."""
    return corrections.unify_locations(spark, _out(spark, out, "locations"), load_tables(spark, path))


def publish_customer_records(spark, path, out=None):
    """Write shipments, events, readings and invoices by the customer they belong to; rows per customer."""
    return customer_records.publish(spark, _out(spark, out, "customer-records"), load_tables(spark, path))


def validate_batch(t: Tables, table: str, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Violations of the batch rows only: rules, keys against stored rows, references."""
    spec = TABLES[table]
    parents = dict(t.items())
    frames = [
        integrity.not_null_violations(batch, spec),
        integrity.check_violations(batch, spec),
        integrity.unique_violations(batch, spec, stored=stored),
        integrity.foreign_key_violations(batch, spec, parents),
    ]
    return integrity._union(frames, batch.sparkSession)


def reload_store(spark, path, out=None, now=None):
    """Write all eight tables, conformed, as one new version; returns rows written per table."""
    now = now or dt.datetime.now(dt.timezone.utc)
    t = load_tables(spark, path)
    frames = {name: integrity.conform(df, TABLES[name]) for name, df in t.items()}
    root = _out(spark, out, "reload")
    manifest = store.publish_version(spark, root, frames)
    catalog.publish_store_views(spark, manifest)
    written = store.read_store(spark, root, manifest)
    return _row_counts(dict(written.items()))


def load_tables_schema(spark, path):
    """One row per declared column as read: table, column, type and declared nullability.

    Spark reads every Parquet column as nullable, so nullability is the
    declared contract's, while the type is the one the scan produced. Tables
    stored with types that can't be read as the declared ones are refused.
    """
    check_stored_types(spark, path)
    t = load_tables(spark, path)
    rows = [
        (name, f.name, f.dataType.simpleString(), not TABLES[name].col(f.name).required)
        for name, df in t.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def publish_views(spark, path, as_of=T.AS_OF, database=None):
    return catalog.publish_views(spark, path, as_of, database)


def run_business_reports(spark, path, out=None):
    """Write the twelve business reports from one read of the tables; rows per report."""
    t = load_tables(spark, path)
    root = _out(spark, out, "reports")
    outputs = {name: (fn(t), f"{root}/{name}.parquet") for name, fn in reports.REPORTS.items()}
    _write_all(outputs)
    return _row_counts({name: spark.read.parquet(path) for name, (_, path) in outputs.items()}, "report_name")


def acceptance_suite(spark, path, out=None, enforce=False):
    """Structural report, then (only when it passes) exceptions and acceptance metrics.

    With ``enforce`` a failing structural check raises after the structural
    report is written; without it the structural rows are returned alone.
    """
    t = load_tables(spark, path)
    root = _out(spark, out, "acceptance")
    structural = quality.structural_quality_report(t)
    structural.write.mode("errorifexists").parquet(f"{root}/structural_quality_report.parquet")
    structural = spark.read.parquet(f"{root}/structural_quality_report.parquet")
    rows = structural.select(
        F.lit("structural").alias("section"), F.col("check_name").alias("item_name"), "issue_count", "result"
    )
    if not structural.where(F.col("result") == "FAIL").isEmpty():
        if enforce:
            raise quality.QualityGateError("One or more structural data-quality checks failed")
        return rows
    _write_all(
        {
            name: (fn(t), f"{root}/{name}.parquet")
            for name, fn in (
                ("operational_exception_summary", quality.operational_exception_summary),
                ("table_row_counts", quality.table_row_counts),
                ("delivery_snapshot", quality.delivery_snapshot),
                ("lifecycle_snapshot", quality.lifecycle_snapshot),
                ("extreme_on_time_rates", quality.extreme_on_time_rates),
                ("excursion_readings", quality.excursion_readings),
                ("overdue_invoices", quality.overdue_invoices),
                ("recent_latest_statuses", quality.recent_latest_statuses),
            )
        }
    )
    operational = spark.read.parquet(f"{root}/operational_exception_summary.parquet")
    return rows.unionByName(
        operational.select(
            F.lit("operational").alias("section"), F.col("exception_name").alias("item_name"), "issue_count", "result"
        )
    )


def snapshot_tables(spark, path, out=None, now=None):
    return snapshots.snapshot_tables(spark, load_tables(spark, path), _out(spark, out, "snapshots"), now)


def restore_snapshot(spark, path, out=None, snapshot=None):
    """Restore ``snapshot``, or a new one of the tables at ``path``, into a separate target and verify it."""
    root = _out(spark, out, "restore")
    if snapshot:
        return snapshots.restore_snapshot(spark, snapshot, f"{root}/target", primary=path)
    manifest = snapshot_tables(spark, path, f"{root}/snapshots")
    name = manifest.first()["snapshot_name"]
    return snapshots.restore_snapshot(spark, f"{root}/snapshots/{name}", f"{root}/target", primary=path)


JOBS = {
    name: fn
    for name, fn in dict(globals()).items()
    if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_")
    and name not in {"migrate_source_system", "source_system_report", "conformed_tables", "append_batch", "validate_batch", "main"}
}
# The schema report is known to users by the name of what it checks.
JOBS["load_tables"] = load_tables_schema


# Parameters that the command line passes on to jobs that have them.
OPTIONS = {
    "as_of": (str, "reporting date, such as 2026-07-16"),
    "cutoff": (str, "instant from which rows are new, or before which trips are closed"),
    "limit": (int, "rows to return"),
    "window_minutes": (float, "minutes that two sensors' readings may be apart"),
    "threshold": (Decimal, "degrees from the target above which a reading is an excursion"),
    "customer_id": (int, "customer to look up"),
    "parent": (str, "table to delete from"),
    "table": (str, "table to change"),
    "ids": (lambda text: [int(i) for i in text.split(",")], "ids to delete, separated by commas"),
    "snapshot": (str, "folder of the snapshot to restore"),
    "database": (str, "catalog database that keeps the views; without one they end with the job"),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one frostline job over a folder of freight tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for the eight tables")
    parser.add_argument(
        "--out",
        help="for jobs that write (store, layouts, snapshots, deletes, migration): where to write; "
        "for the others: write the result here as Parquet instead of printing it",
    )
    parser.add_argument("--master", default=None)
    for option, (kind, text) in OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", type=kind, help=text)
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    takes = inspect.signature(job).parameters
    given = {option: value for option in OPTIONS if (value := getattr(args, option)) is not None}
    if unknown := [option for option in given if option not in takes]:
        parser.error(f"{args.job} has no {', '.join(unknown)}")
    spark = get_session(args.master)
    if "ids" in given:
        given["ids"] = spark.createDataFrame([(i,) for i in given["ids"]], "id bigint")
    if "enforce" in takes:
        given["enforce"] = True
    writes = "out" in takes
    result = job(spark, args.tables, **given, **({"out": args.out} if writes else {}))
    if args.job == "quality_gate":
        result = _materialized(result)
    if args.out and not writes:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    if args.job == "quality_gate":
        quality.enforce_quality_gate(result)


if __name__ == "__main__":
    main()
