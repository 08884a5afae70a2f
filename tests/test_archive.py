"""Moving readings into the archive: nothing lost, nothing doubled, and a summary that follows."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from frostline.plans import archive, store
from tests.builders import d, make_tables, reading, shipment, ts

CUTOFF = "2026-03-03"


def tables(spark, n=400):
    rng = random.Random(9)
    ends = {1: "2026-03-02 12:00:00", 2: "2026-03-03 00:00:00", 3: "2026-03-01 09:00:00", 4: None, 5: "2026-01-01 00:00:00"}
    shipments = [
        shipment(i, actual_delivery_at=end and ts(end), required_temperature_c=None if i == 3 else d("2.00")) for i, end in ends.items()
    ]
    when = lambda: f"2026-0{rng.randrange(1, 5)}-{rng.randrange(1, 4):02} {rng.randrange(24):02}:00:00"
    rows = [reading(i, rng.choice([1, 1, 2, 3, 4, 99]), rng.choice(["5.00", "5.01", "-1.01", "0.33", "-85.00"]), when()) for i in range(n)]
    return make_tables(spark, shipments=shipments, temperature_readings=rows + rows[:40]), rows


def by_hand(rows):
    days = defaultdict(list)
    for r in rows:
        if r["shipment_id"] in (1, 3):
            days[r["shipment_id"], r["recorded_at"].date()].append(r["temperature_c"])
    mean = lambda temps: (sum(temps) / Decimal(len(temps))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return {
        (sid, day, len(x), min(x), max(x), mean(x), 0 if sid == 3 else sum(abs(c - 2) > 3 for c in x)) for (sid, day), x in days.items()
    }


def stored(spark, root):
    manifest = store.current_manifest(spark, root)
    read = lambda name: spark.read.parquet(*manifest["tables"][name]).select("reading_id", "shipment_id").collect()
    return read(archive.LIVE), read(archive.ARCHIVE)


def test_archive_rerun_late_arrivals_and_a_stopped_run(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    t, rows = tables(spark)
    run = lambda: archive.archive_readings(spark, root, t.shipments, t.temperature_readings, CUTOFF).collect()
    out = run()
    assert len(out) == len(by_hand(rows)) and {tuple(r) for r in out} == by_hand(rows)
    live, old = stored(spark, root)
    assert sorted(r.reading_id for r in live + old) == sorted([r["reading_id"] for r in rows] + list(range(40)))
    assert {r.shipment_id for r in old} == {1, 3} and {r.shipment_id for r in live} == {2, 4, 99}
    version = store.current_manifest(spark, root)["version"]
    assert {tuple(r) for r in run()} == by_hand(rows) and store.current_manifest(spark, root)["version"] == version

    late = [reading(9000, 1, "9.00", "2026-03-01 01:00:00"), reading(9001, 4, "9.00"), reading(9002, 3, "9.00", "2026-07-01 00:00:00")]
    store.append_batch(spark, root, archive.LIVE, make_tables(spark, temperature_readings=late).temperature_readings)
    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            run()
    assert len(stored(spark, root)[0]) == len(live) + 3
    assert {tuple(r) for r in run()} == by_hand(rows + late)
    assert [len(part) for part in stored(spark, root)] == [len(live) + 1, len(old) + 2]


def test_readings_are_never_sorted_by_trip(spark, tmp_path, written_plans):
    t, _ = tables(spark, 50)
    run = lambda: archive.archive_readings(spark, str(tmp_path), t.shipments, t.temperature_readings, CUTOFF)
    run()
    store.append_batch(spark, str(tmp_path), archive.LIVE, make_tables(spark, temperature_readings=[reading(9000, 1, "9.00")]).temperature_readings)
    run()
    assert len(written_plans) == 7 and not any("SortMergeJoin" in plan for _, plan in written_plans)
