"""Small random freight tables full of awkward cases, written as Parquet.

Every value is made up for the tests. The tables keep only what the stored
tables promise (unique ids for dimensions, shipments and invoices; copies of
events and readings share their id) and otherwise mix in what real exports
contain: unknown references, NULLs, misspelled statuses, equal instants,
repeated and re-sent events, readings exactly on the excursion threshold,
negative money and invoices that do not match their shipment.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from frostline.sources.schema import TABLES

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 11, 1, tzinfo=UTC)


def _arrow_type(dtype):
    name = dtype.simpleString()
    if name == "bigint":
        return pa.int64()
    if name == "smallint":
        return pa.int16()
    if name == "string":
        return pa.string()
    if name == "boolean":
        return pa.bool_()
    if name == "date":
        return pa.date32()
    if name == "timestamp":
        return pa.timestamp("us", tz="UTC")
    if name.startswith("decimal"):
        return pa.decimal128(dtype.precision, dtype.scale)
    raise ValueError(name)


def _write(folder: str, name: str, rows: list[dict]) -> None:
    table = TABLES[name]
    schema = pa.schema([(c.name, _arrow_type(c.dtype)) for c in table.columns])
    columns = {c.name: [r.get(c.name) for r in rows] for c in table.columns}
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))


def _maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def _money(rng, lo, hi) -> Decimal:
    return Decimal(rng.randint(lo * 100, hi * 100)) / 100


def write_random_tables(folder: str, seed: int, shipments: int = 160) -> None:
    rng = random.Random(seed)
    os.makedirs(folder, exist_ok=True)
    created = BASE

    customers = [
        {
            "customer_id": i,
            "customer_name": rng.choice(["Émile Foods", "North Farms ", "NORTH FARMS", "Baie Fresh", "Delta"]) + f" {i}",
            "customer_type": rng.choice(["RETAILER", "GROWER", "OTHER", "Retailer", ""]),
            "email": _maybe(rng, rng.choice(["a@x.test", "b@x.test", f"c{i}@x.test"]), 0.3),
            "phone": None,
            "active": _maybe(rng, rng.random() < 0.8, 0.1),
            "created_at": created,
        }
        for i in range(1, 11)
    ]
    locations = [
        {
            "location_id": i,
            "facility_name": _maybe(rng, f"Dock {i}"),
            "address_line": rng.choice(["1 Main", "2 Main", None]),
            "city": rng.choice(["Alder", "Birch", "BIRCH", "Cedar "]),
            "province_state": rng.choice(["North", "South"]),
            "country": _maybe(rng, "Canada"),
            "postal_code": None,
            "created_at": created,
        }
        for i in range(1, 8)
    ]
    drivers = [
        {
            "driver_id": i,
            "first_name": rng.choice(["Ana", "Luc ", "Zoë"]),
            "last_name": rng.choice(["Roy", "Kim"]),
            "license_number": rng.choice(["L1", "L2", f"L{i}x"]),
            "hire_date": dt.date(2020, 1, 1) + dt.timedelta(days=i),
            "active": rng.random() < 0.7,
            "created_at": created,
        }
        for i in range(1, 6)
    ]
    vehicles = [
        {
            "vehicle_id": i,
            "unit_number": rng.choice(["U1", f"U{i}"]),
            "vehicle_type": rng.choice(["TRACTOR", "DRY_VAN", "van"]),
            "model_year": rng.choice([2019, 2021, 1899]),
            "refrigerated": rng.random() < 0.5,
            "active": rng.random() < 0.8,
            "created_at": created,
        }
        for i in range(1, 5)
    ]

    ships, history, readings, invoices = [], [], [], []
    status_id, reading_id, invoice_id = 1, 1, 1
    cargo = [("FROZEN_FOOD", Decimal("-18.00")), ("DAIRY", Decimal("2.00")), ("DRY_GOODS", None), ("dairy", Decimal("4.00"))]
    for sid in range(1, shipments + 1):
        pickup = BASE + dt.timedelta(days=rng.randint(0, 240), hours=rng.randint(0, 23))
        schedule = _maybe(rng, pickup + dt.timedelta(hours=rng.randint(-2, 60)), 0.05)
        picked = _maybe(rng, pickup + dt.timedelta(hours=rng.randint(-1, 3)), 0.15)
        delivered = None
        if picked is not None and schedule is not None and rng.random() < 0.8:
            delivered = schedule + dt.timedelta(hours=rng.choice([-3, -1, 0, 0, 1, 1, 2, 5]))
        elif picked is not None and rng.random() < 0.3:
            delivered = picked + dt.timedelta(hours=rng.randint(1, 30))
        kind, target = rng.choice(cargo)
        revenue = _money(rng, -50, 900)
        customer_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 42, None])
        ships.append(
            {
                "shipment_id": sid,
                "reference_number": rng.choice([f"REF-{sid}", f"REF-{sid}", "REF-DUP", None, f"ref-{sid}"]),
                "customer_id": customer_id,
                "driver_id": rng.choice([1, 2, 3, 4, 5, 9, None]),
                "vehicle_id": rng.choice([1, 2, 3, 4, None]),
                "origin_location_id": rng.choice([1, 2, 3, 4, 9, None]),
                "destination_location_id": rng.choice([1, 2, 5, 6, 7]),
                "scheduled_pickup_at": _maybe(rng, pickup, 0.03),
                "actual_pickup_at": picked,
                "scheduled_delivery_at": schedule,
                "actual_delivery_at": delivered,
                "cargo_type": _maybe(rng, kind, 0.05),
                "weight_kg": _money(rng, 0, 5000),
                "agreed_revenue": revenue,
                "estimated_cost": _money(rng, 0, 700),
                "required_temperature_c": target,
                "source_system": rng.choice(["TMS", "EDI", "edi", None]),
                "created_at": created,
            }
        )
        # Events: a few statuses at a few instants, with ties, copies and re-sends.
        instants = [pickup - dt.timedelta(days=1), pickup, pickup + dt.timedelta(hours=1)]
        if delivered is not None:
            instants.append(delivered)
        for _ in range(rng.randint(0, 5)):
            status = rng.choice(["CREATED", "PICKED_UP", "IN_TRANSIT", "DELAYED", "DELIVERED", "CANCELLED", "Delivered", "DELAYED "])
            when = rng.choice(instants)
            row = {
                "status_id": status_id,
                "shipment_id": sid if rng.random() > 0.03 else 10_000 + sid,
                "status": status,
                "status_time": when,
                "notes": _maybe(rng, rng.choice(["ok", "late é", "x" * 50]), 0.5),
                "created_at": when + dt.timedelta(hours=rng.choice([0, 0, 1, 5, 48, -1])),
            }
            history.append(row)
            if rng.random() < 0.1:
                history.append(dict(row))
            if rng.random() < 0.05:
                history.append({**row, "status_id": status_id + 100_000})
            status_id += 1
        # Readings: around the target, some exactly 3.00 away, copies and re-uploads.
        if picked is not None:
            base = target if target is not None else Decimal("5.00")
            for k in range(rng.randint(0, 7)):
                offset = rng.choice([Decimal("0.50"), Decimal("3.00"), Decimal("-3.00"), Decimal("3.01"), Decimal("-6.25"), Decimal("0")])
                at = picked + dt.timedelta(hours=k * rng.choice([1, 2]))
                row = {
                    "reading_id": reading_id,
                    "shipment_id": sid if rng.random() > 0.03 else 20_000 + sid,
                    "recorded_at": at,
                    "temperature_c": base + offset,
                    "sensor_id": rng.choice(["LG-00001", "LG-00001-B", "lg-00001"]),
                    "created_at": at + dt.timedelta(hours=rng.choice([0, 1, 30])),
                }
                readings.append(row)
                if rng.random() < 0.1:
                    readings.append(dict(row))
                if rng.random() < 0.05:
                    readings.append({**row, "reading_id": reading_id + 500_000})
                reading_id += 1
        # Invoices: usually for deliveries, sometimes for open trips, sometimes twice.
        if (delivered is not None and rng.random() < 0.85) or rng.random() < 0.05:
            for _ in range(rng.choice([1, 1, 1, 2])):
                status = rng.choice(["PAID", "PENDING", "OVERDUE", "VOID", "paid"])
                due = dt.date(2026, 7, 16) + dt.timedelta(days=rng.choice([-120, -91, -90, -61, -60, -31, -30, -1, 0, 5]))
                invoices.append(
                    {
                        "invoice_id": invoice_id,
                        "invoice_number": rng.choice([f"INV-{invoice_id}", "INV-DUP"]),
                        "shipment_id": sid if rng.random() > 0.03 else 30_000 + sid,
                        "invoice_date": due - dt.timedelta(days=30),
                        "due_date": due,
                        "amount": revenue + rng.choice([Decimal("0"), Decimal("0.01"), Decimal("0.02"), Decimal("-5")]),
                        "payment_status": status,
                        "paid_at": BASE if (status == "PAID") == (rng.random() < 0.9) else None,
                        "created_at": created,
                    }
                )
                invoice_id += 1

    for name, rows in (
        ("customers", customers),
        ("locations", locations),
        ("drivers", drivers),
        ("vehicles", vehicles),
        ("shipments", ships),
        ("shipment_status_history", history),
        ("temperature_readings", readings),
        ("invoices", invoices),
    ):
        _write(folder, name, rows)
