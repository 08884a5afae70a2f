"""Stored tables that change by key: refreshed reporting views and merged feeds of changes."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructField, StructType, TimestampType

from frostline.operators import views
from frostline.plans import change_feed, jobs, keyed_tables, reporting_tables, store
from frostline.sources.schema import TABLES
from frostline.sources.tables import Tables, load_tables
from tests.builders import make_tables, shipment, ts
from tests.random_tables import write_random_tables


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(keyed_tables, "BLOCK_KEYS", 7)


def whole_views(t):
    return {
        "vw_shipment_current_status": views.shipment_current_status(t),
        "vw_customer_delivery_performance": views.customer_delivery_performance(t),
        "vw_invoice_aging": views.invoice_aging(t),
    }


def assert_stored(spark, root, t):
    for view, rows in whole_views(t).items():
        stored = keyed_tables.read(spark, root, view, rows.schema).select(*rows.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect())), view


def test_refreshes_equal_a_full_rebuild(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "views")
    write_random_tables(folder, 5)
    t = load_tables(spark, folder)
    # rows arrive in four lots, in no order of time
    lot = lambda df, n: df.where(f"pmod(hash({df.columns[0]}, 1), 4) {n}")
    for n in range(4):
        known, new = (Tables(**{name: lot(df, f"{sign} {n}") for name, df in t.items()}) for sign in ("<=", "="))
        reporting_tables.refresh(spark, root, known, new)
        assert_stored(spark, root, known)
    version = store.current_manifest(spark, root)["version"]
    again = reporting_tables.refresh(spark, root, t, t).collect()
    assert all(r.rows_added == r.rows_changed == 0 and r.row_count > 0 for r in again)
    assert store.current_manifest(spark, root)["version"] == version


def test_refresh_job_reports_what_changed(spark, tables_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "BLOCK_KEYS", 1000)
    root = str(tmp_path / "views")
    t = load_tables(spark, tables_dir("odd"))
    early = Tables(**{name: df.where("created_at < TIMESTAMP '2026-07-01 00:00:00Z'") for name, df in t.items()})
    before = {view: {r[0]: r for r in rows.select(reporting_tables.VIEW_KEYS[view], "*").collect()} for view, rows in whole_views(early).items()}
    after = {view: {r[0]: r for r in rows.select(reporting_tables.VIEW_KEYS[view], "*").collect()} for view, rows in whole_views(t).items()}
    for r in jobs.refresh_reporting_tables(spark, tables_dir("odd"), out=root).collect():
        old, now = before[r.view_name], after[r.view_name]
        assert (r.rows_added, r.row_count) == (len(now.keys() - old.keys()), len(now))
        assert r.rows_changed == sum(now[k] != old[k] for k in old)
    assert_stored(spark, root, t)


def test_a_stopped_refresh_leaves_the_stored_views(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "views")
    first = make_tables(spark, customers=[{"customer_id": 1, "customer_name": "a"}], shipments=[shipment(1)])
    reporting_tables.refresh(spark, root, first, first)
    more = make_tables(spark, customers=[{"customer_id": 1, "customer_name": "a"}], shipments=[shipment(1), shipment(2)])
    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            reporting_tables.refresh(spark, root, more, more)
    assert_stored(spark, root, first)
    reporting_tables.refresh(spark, root, more, more)
    assert_stored(spark, root, more)


def test_any_order_and_batching_of_a_feed_gives_one_table(spark, tmp_path):
    rng = random.Random(6)
    at = lambda hour: ts("2026-07-01 00:00:00") + dt.timedelta(hours=hour)
    columns = TABLES["shipments"].column_names
    start = make_tables(spark, shipments=[shipment(i, source_system="OLD") for i in range(20)]).shipments
    changes = [(shipment(rng.randrange(40), source_system=f"S{n}"), at(rng.randrange(6))) for n in range(150)]
    changes += changes[:30]
    tables = []
    for batches in (1, 3, 10):
        root = str(tmp_path / str(batches))
        change_feed.start_table(spark, root, "shipments", start)
        rng.shuffle(changes)
        for k in range(batches):
            rows = [tuple(row.get(c) for c in columns) + (time,) for row, time in changes[k::batches]]
            feed = spark.createDataFrame(rows, StructType([*start.schema, StructField("change_time", TimestampType())]))
            out = {r.shipment_id: r for r in change_feed.merge_changes(spark, root, "shipments", feed).collect()}
            assert set(out) == {row["shipment_id"] for row, _ in changes[k::batches]}
        if batches == 1:
            times = {i: {t for row, t in changes if row["shipment_id"] == i} for i in out}
            assert all(r.change_count == len(times[i]) and r.action == ("updated" if i < 20 else "inserted") for i, r in out.items())
        stored = store.read_store_table(spark, store.current_manifest(spark, root), "shipments").collect()
        assert stored and {r.shipment_id for r in stored} == {*range(20), *times}
        newest = {i: max(ts) for i, ts in times.items()}
        allowed = {i: {row["source_system"] for row, t in changes if row["shipment_id"] == i and t == newest[i]} for i in times}
        assert all(r.source_system in allowed.get(r.shipment_id, {"OLD"}) for r in stored)
        tables.append(sorted(map(str, stored)))
    assert tables[0] == tables[1] == tables[2]


def test_writers_of_one_block_do_not_overwrite_each_other(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    rows = lambda *ids: keyed_tables.Change("id", spark.createDataFrame([(i,) for i in ids], "id long"))
    keyed_tables.upsert(spark, root, {"t": rows(1, 50)})
    commit = store.commit

    def overtaken(*args):
        monkeypatch.setattr(store, "commit", commit)
        keyed_tables.upsert(spark, root, {"t": rows(2)})
        return commit(*args)

    monkeypatch.setattr(store, "commit", overtaken)
    with pytest.raises(keyed_tables.StoreMovedError):
        keyed_tables.upsert(spark, root, {"t": rows(3)})
    assert sorted(r.id for r in keyed_tables.read(spark, root, "t", rows(1).rows.schema).collect()) == [1, 2, 50]
