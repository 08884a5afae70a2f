"""Versions of the store: order, competing writers, appended batches and restores."""

import os

import pytest

from frostline.plans import jobs, markers, snapshots, store
from frostline.session import partitions_for
from frostline.sources.tables import read_raw


def customers(spark, n):
    return spark.range(n).selectExpr("id AS customer_id")


def count(spark, root):
    return store.read_store_table(spark, store.current_manifest(spark, root), "customers").count()


def test_versions_follow_each_other_and_keep_other_tables(spark, tmp_path):
    root = str(tmp_path)
    assert store.current_manifest(spark, root) is None
    store.publish_version(spark, root, {"customers": customers(spark, 1), "drivers": spark.range(3)})
    assert store.publish_version(spark, root, {"customers": customers(spark, 2)})["version"] == "v000000000002"
    assert count(spark, root) == 2 and "drivers" in store.current_manifest(spark, root)["tables"]


def test_competing_appends_both_survive(spark, tmp_path):
    root = str(tmp_path)
    store.publish_version(spark, root, {"customers": customers(spark, 1)})
    first, late = [], customers(spark, 5)

    def change(tables):
        if not first:  # another writer commits between this one's read and its commit
            first.append(store.append_batch(spark, root, "customers", late))
        return tables | {"customers": [*tables["customers"], *store.write_frames(root, {"customers": customers(spark, 7)})["customers"]]}

    store.commit(spark, root, change)
    assert count(spark, root) == 1 + 5 + 7
    assert store.append_batch(spark, root, "customers", late)[1] is False


def test_a_marker_is_created_once(spark, tmp_path):
    path = f"{tmp_path}/m/one"
    assert markers.create_once(spark, path, "a") and not markers.create_once(spark, path, "b")
    assert markers.read(spark, path) == "a" and markers.names(spark, f"{tmp_path}/m") == ["one"]


def test_restore_refuses_the_primary_under_any_spelling(spark, tmp_path):
    for other in (f"file://{tmp_path}/", f"{tmp_path}/x/..", os.path.relpath(tmp_path)):
        with pytest.raises(snapshots.RestoreError):
            snapshots.restore_snapshot(spark, "unused", other, primary=str(tmp_path))


def test_files_with_different_columns_keep_all_values(spark, tmp_path):
    path = f"{tmp_path}/shipments.parquet"
    spark.sql("SELECT 1L AS shipment_id").write.parquet(path)
    spark.sql("SELECT 2L AS shipment_id, 'TMS' AS source_system").write.mode("append").parquet(path)
    found = jobs.migrate_source_system(read_raw(spark, str(tmp_path), "shipments")).collect()
    assert {r.shipment_id: r.source_system for r in found}[2] == "TMS"


def test_unknown_sizes_are_an_error(spark):
    cached = spark.range(10).cache()
    with pytest.raises(ValueError, match="number of partitions"):
        partitions_for(cached)
    cached.unpersist()


def test_parents_whose_references_are_cleared_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="delete_set_null"):
        jobs.delete_restrict(spark, str(tmp_path), parent="drivers")


def test_the_structural_report_agrees_with_its_single_checks(spark, tables_dir):
    folder = tables_dir("sf0.001")
    single = [getattr(jobs, name)(spark, folder).first() for name in dir(jobs) if name.startswith("dq_")]
    report = {r.check_name: (r.issue_count, r.result) for r in jobs.structural_quality_report(spark, folder).collect()}
    assert report == {r.check_name: (r.issue_count, "FAIL" if r.issue_count else "PASS") for r in single}
    assert len(report) == 15
