"""Backlogs, empty moves, lateness and sensor comparisons against plain loops over made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

from frostline.operators import dispatch, sensors
from frostline.plans import customer_records
from tests.builders import customer, d, event, invoice, make_tables, reading, shipment, ts

HOUR = dt.timedelta(hours=1)
START = ts("2026-05-20 00:00:00")


def rounded(value: Fraction) -> Decimal:
    return (Decimal(value.numerator * 1000) / value.denominator / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_daily_counts_equal_a_look_at_every_shipment_every_day(spark):
    rng = random.Random(5)
    events = []
    for i in range(500):
        at = START + rng.choice([rng.randrange(400), rng.randrange(1500)]) * HOUR
        row = {"status_id": i, "shipment_id": rng.choice([1, 1, rng.randrange(60)]), "status": rng.choice(["A", "A ", "B"]), "status_time": at}
        events += [row] * rng.choice([1, 1, 1, 2])
    rows = [shipment(i) for i in range(50)]
    known = sorted((e["status_time"], e["status_id"], e["shipment_id"], e["status"]) for e in events if e["shipment_id"] < 50)
    want, yesterday, day = set(), {}, known[0][0].date()
    while day <= known[-1][0].date():
        today = {sid: status for at, _, sid, status in known if at.date() <= day}
        for status in set(today.values()):
            here = [sid for sid in today if today[sid] == status]
            want.add((day, status, len(here), sum(yesterday.get(sid) != status for sid in here)))
        yesterday, day = today, day + dt.timedelta(days=1)
    out = dispatch.daily_status_counts(make_tables(spark, shipments=rows, shipment_status_history=events)).collect()
    assert len(out) == len(want) and {tuple(r) for r in out} == want


def test_empty_moves_equal_a_walk_along_each_vehicles_trips(spark):
    rng = random.Random(6)
    rows = []
    for i in range(700):
        start = START + rng.randrange(6000) * HOUR / 2
        end = rng.choice([None, start, start - HOUR, *(start + rng.choice([1, 2, 5, 60]) * HOUR for _ in range(12))])
        places = {"origin_location_id": rng.choice([1, 2, 3, None]), "destination_location_id": rng.choice([1, 2, 3, None])}
        rows.append(shipment(i, vehicle_id=rng.choice([1, 1, 1, 2, 3, None]), actual_pickup_at=start, actual_delivery_at=end, **places))
    trips = [r for r in rows if r["vehicle_id"] and r["actual_delivery_at"] and r["actual_delivery_at"] > r["actual_pickup_at"]]
    moves = defaultdict(list)
    for vehicle in (1, 2, 3):
        own = [r for r in trips if r["vehicle_id"] == vehicle]
        for start in {r["actual_pickup_at"] for r in own}:
            earlier = [r for r in own if r["actual_pickup_at"] < start]
            last = max(earlier, key=lambda r: (r["actual_delivery_at"], r["shipment_id"]), default=None)
            if last and last["actual_delivery_at"] < start:
                begun = min((r for r in own if r["actual_pickup_at"] == start), key=lambda r: r["shipment_id"])
                pair = last["destination_location_id"], begun["origin_location_id"]
                if None not in pair and pair[0] != pair[1]:
                    moves[pair].append((vehicle, start - last["actual_delivery_at"]))
    want = set()
    for pair, some in moves.items():
        loaded = sum((r["origin_location_id"], r["destination_location_id"]) == pair for r in trips)
        idle = Fraction(sum((x for _, x in some), dt.timedelta()) // dt.timedelta(seconds=1), 3600 * len(some))
        want.add((*pair, len(some), len({v for v, _ in some}), rounded(idle), loaded))
    out = dispatch.empty_moves(make_tables(spark, shipments=rows)).collect()
    assert want and len(out) == len(want) and {tuple(r) for r in out} == want


def late_tables(rng):
    rows = []
    for i in range(3000):
        due = ts("2026-01-01 00:00:00") + rng.randrange(4300) * HOUR
        who = rng.randrange(1, 20)
        late = who == 7 or rng.random() < 0.2
        done = due + (HOUR if late else -HOUR)
        rows.append(shipment(i, customer_id=who, driver_id=rng.choice([None, 1, 2]), scheduled_delivery_at=due, actual_delivery_at=done))
    return rows


def test_lateness_is_learned_from_the_past_only(spark):
    cutoff = ts("2026-04-01 00:00:00")
    rows = late_tables(random.Random(7))
    out = {r.shipment_id: r for r in dispatch.late_delivery_risk(make_tables(spark, shipments=rows), cutoff).collect()}
    coming = [r for r in rows if r["scheduled_delivery_at"] >= cutoff and r["actual_delivery_at"] >= cutoff]
    assert set(out) == {r["shipment_id"] for r in coming}
    past = [r["actual_delivery_at"] > r["scheduled_delivery_at"] for r in rows if r["actual_delivery_at"] < cutoff]
    share = sum(past) / len(past)
    mean = lambda values: sum(values) / len(values)
    assert mean([(r.late_probability - r.late) ** 2 for r in out.values()]) < mean([(share - r.late) ** 2 for r in out.values()])
    always = {r["shipment_id"] for r in coming if r["customer_id"] == 7}
    assert min(out[i].late_probability for i in always) > max(out[i].late_probability for i in out if i not in always)

    unknown = [r | {c: None for c in ("actual_pickup_at", "actual_delivery_at") if r[c] >= cutoff} for r in rows]
    blind = dispatch.late_delivery_risk(make_tables(spark, shipments=unknown), cutoff).collect()
    # deliveries made before the cutoff, but scheduled after it, are history in both
    assert all(abs(out[r.shipment_id].late_probability - r.late_probability) < 1e-9 and r.late is None for r in blind)


def test_lateness_without_any_past_delivery(spark):
    out = dispatch.late_delivery_risk(make_tables(spark, shipments=[shipment(1, customer_id=None)]), "2026-01-01").collect()
    assert [tuple(r) for r in out] == [(1, 0.5, False)]


def test_sensor_pairs_equal_all_pairs_of_readings(spark):
    rng = random.Random(8)
    readings = []
    for i in range(900):
        at = START + rng.choice([dt.timedelta(minutes=5) * rng.randrange(60), dt.timedelta(seconds=rng.randrange(18000))])
        row = {"reading_id": i, "shipment_id": rng.choice([1, 1, 2, 3]), "recorded_at": at}
        row |= {"sensor_id": rng.choice(["lg-1", " LG-1", "LG-2", "LG-1-B"]), "temperature_c": d(rng.choice(["2.00", "2.35", "-80.00", "60.00", "60.01"]))}
        readings += [row, *[row | {"reading_id": 1000 + i}] * (rng.random() < 0.2)]
    own = {(r["shipment_id"], r["sensor_id"].strip().upper(), r["recorded_at"], r["temperature_c"]) for r in readings if r["temperature_c"] <= 60}
    met = defaultdict(list)
    for x, y in combinations(sorted(own, key=lambda r: r[1]), 2):
        if x[0] == y[0] and x[1] != y[1] and abs(x[2] - y[2]) <= dt.timedelta(minutes=5):
            met[x[1], y[1]].append((x[0], y[3] - x[3]))
    want = set()
    for pair, some in met.items():
        differences = [x for _, x in some]
        mean = rounded(Fraction(sum(differences)) / len(some))
        want.add((*pair, len({s for s, _ in some}), len(some), mean, max(map(abs, differences))))
    out = sensors.sensor_agreement(make_tables(spark, temperature_readings=readings)).collect()
    assert len(want) == 3 and len(out) == 3 and {tuple(r) for r in out} == want


def test_each_customer_gets_its_own_records(spark, tmp_path):
    t = make_tables(
        spark,
        customers=[customer(1), customer(2, active=False), customer(3)],
        shipments=[shipment(1), shipment(2, customer_id=2), shipment(3, customer_id=9), shipment(4, customer_id=None), shipment(5)],
        shipment_status_history=[
            *[event(1, 1, "CREATED", "2026-03-01 00:00:00")] * 2,
            event(2, 1, "CREATED", "2026-03-01 00:00:00"),
            event(3, 3, "CREATED", "2026-03-01 00:00:00"),
            event(4, 77, "CREATED", "2026-03-01 00:00:00"),
        ],
        temperature_readings=[reading(1, 2, "2.00"), reading(2, 4, "2.00")],
        invoices=[invoice(1, 1, "PAID", "2026-04-01"), invoice(2, 2, "PAID", "2026-04-01")],
    )
    out = customer_records.publish(spark, str(tmp_path / "records"), t)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 2, 0, 1), (2, 1, 0, 1, 1), (3, 0, 0, 0, 0)]
    events = customer_records.owned_tables(t)["shipment_status_history"]
    assert events.columns == [*t.shipment_status_history.columns, "customer_id"]
    assert sorted((r.status_id, r.customer_id) for r in events.collect()) == [(1, 1), (2, 1)]
