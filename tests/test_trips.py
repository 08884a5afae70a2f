"""Vehicle use, trip records and stage durations against plain loops over made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from frostline.operators import trips
from tests.builders import d, make_tables, shipment, ts

HOUR = dt.timedelta(hours=1)
START = ts("2026-05-20 00:00:00")


def rounded(value: Fraction) -> Decimal:
    return (Decimal(value.numerator * 1000) / value.denominator / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)


def micros(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def test_fleet_use_equals_a_count_of_every_quarter_hour(spark):
    rng = random.Random(2)
    as_of, quarter = START + 57 * 24 * HOUR, HOUR / 4
    at = lambda: START + rng.randrange(-400, 6000) * quarter
    rows = []
    for i in range(260):
        start = at()
        # vehicle 1 has most trips; some touch, some nest, some cross months, some are still open
        end = rng.choice([None, start, start - HOUR, *(start + rng.choice([1, 2, 8, 100, 2900]) * quarter for _ in range(12))])
        rows.append(shipment(i, vehicle_id=rng.choice([1, 1, 1, 2, 3, 9, None]), actual_pickup_at=rng.choice([None, *[start] * 9]), actual_delivery_at=end))
    vehicles = [{"vehicle_id": v, "unit_number": f"U{v}"} for v in (1, 2, 3, 4)]
    depth, names = defaultdict(Counter), defaultdict(set)
    for r in rows:
        start, end = r["actual_pickup_at"], r["actual_delivery_at"] or as_of
        while start and start < min(end, as_of) and r["vehicle_id"] in (1, 2, 3, 4):
            month = r["vehicle_id"], start.date().replace(day=1)
            depth[month][start] += 1
            names[month].add(r["shipment_id"])
            start += quarter
    want = set()
    for (vehicle, month), quarters in depth.items():
        length = min((month + dt.timedelta(days=32)).replace(day=1), as_of.date()) - month
        busy, double = len(quarters), sum(n > 1 for n in quarters.values())
        hours = (rounded(Fraction(n, 4)) for n in (busy, double))
        want.add((vehicle, f"U{vehicle}", month, len(names[vehicle, month]), *hours, rounded(Fraction(100 * busy, length.days * 96))))
    out = trips.fleet_utilization(make_tables(spark, shipments=rows, vehicles=vehicles), as_of).collect()
    assert len(out) == len(want) and {tuple(r) for r in out} == want


def test_trip_records_equal_sorted_readings(spark):
    rng = random.Random(3)
    rows, readings = [], []
    for i in range(60):
        start = START + rng.randrange(300) * HOUR
        end = rng.choice([None, start, *(start + rng.choice([1, 5, 30, 700]) * HOUR for _ in range(8))])
        rows.append(shipment(i, actual_pickup_at=start, actual_delivery_at=end, required_temperature_c=rng.choice([None, *[d("2.00")] * 7])))
        for _ in range(rng.choice([0, 1, 5, 600 if i < 3 else 9])):
            at = start + rng.choice([dt.timedelta(0), (end or start) - start, rng.randrange(-2, 40) * HOUR, rng.randrange(10**9) * dt.timedelta(microseconds=1)])
            temperature = rng.choice(["5.00", "5.01", "-1.00", "60.00", "60.01", "-80.00", "-85.00", "2.50"])
            for _ in range(rng.choice([1, 1, 2])):
                readings.append({"reading_id": len(readings), "shipment_id": i, "recorded_at": at, "temperature_c": d(temperature), "sensor_id": rng.choice("ab")})
    out = {r.shipment_id: r for r in trips.trip_monitoring_record(make_tables(spark, shipments=rows, temperature_readings=readings)).collect()}
    trip_ids = set()
    for r in rows:
        start, end = r["actual_pickup_at"], r["actual_delivery_at"]
        if r["required_temperature_c"] is None or not end or end <= start:
            continue
        trip_ids.add(r["shipment_id"])
        own = {(x["sensor_id"], x["recorded_at"], x["temperature_c"]) for x in readings if x["shipment_id"] == r["shipment_id"]}
        own = [x for x in own if start <= x[1] <= end and -80 <= x[2] <= 60]
        times = sorted([start, end, *(x[1] for x in own)])
        got = out[r["shipment_id"]]
        assert got.reading_count == len(own)
        assert got.longest_gap_hours == rounded(Fraction(micros(max(b - a for a, b in zip(times, times[1:]))), micros(HOUR)))
        if own:
            assert got.in_range_pct == rounded(Fraction(100 * sum(abs(x[2] - 2) <= 3 for x in own), len(own)))
            mean = sum(math.exp(-10000 / (float(x[2]) + 273.15)) for x in own) / len(own)
            assert got.mean_kinetic_c == pytest.approx(-10000 / math.log(mean) - 273.15)
        else:
            assert got.in_range_pct is None and got.mean_kinetic_c is None
    assert set(out) == trip_ids


def test_stage_durations_equal_sorted_events(spark):
    rng = random.Random(4)
    events = []
    for i in range(1500):
        row = {"status_id": i, "shipment_id": rng.choice([1, 1, rng.randrange(200)]), "status": rng.choice(["A", "A ", "B"]), "status_time": START + rng.randrange(4000) * HOUR / 4}
        events += [row, *[row] * (rng.random() < 0.1), *[row | {"status_id": 5000 + i}] * (rng.random() < 0.1)]
    first = {}
    for e in events:
        key = e["shipment_id"], e["status"], e["status_time"]
        first[key] = min(first.get(key, e["status_id"]), e["status_id"])
    by_shipment = defaultdict(list)
    for (sid, status, at), number in first.items():
        by_shipment[sid].append((at, number, status))
    lasted = defaultdict(list)
    for own in map(sorted, by_shipment.values()):
        for a, b in zip(own, own[1:]):
            lasted[a[2], b[2]].append(micros(b[0] - a[0]))
    out = {(r.from_status, r.to_status): r for r in trips.stage_durations(make_tables(spark, shipment_status_history=events)).collect()}
    assert set(out) == set(lasted)
    for pair, times in lasted.items():
        times.sort()
        low, high = (times[math.ceil(p * len(times) / 100) - 1] / 3.6e9 for p in (89, 91))
        assert out[pair].transition_count == len(times) and low - 0.01 <= out[pair].p90_hours <= high + 0.01
        assert out[pair].mean_hours == rounded(Fraction(sum(times), len(times) * micros(HOUR)))


def test_no_window_holds_a_whole_trip(spark):
    plan = trips.trip_monitoring_record(make_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("day#" in line for line in windows)
