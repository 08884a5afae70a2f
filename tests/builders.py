"""Small hand-made tables under the declared schemas, for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructField, StructType

from frostline.sources.schema import TABLE_NAMES, TABLES
from frostline.sources.tables import Tables

UTC = dt.timezone.utc
CREATED = dt.datetime(2026, 1, 1, tzinfo=UTC)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> Decimal:
    return Decimal(text)


def make_tables(spark, **rows) -> Tables:
    frames = {}
    for name in TABLE_NAMES:
        table = TABLES[name]
        data = []
        for row in rows.get(name, []):
            full = {"created_at": CREATED, **row}
            data.append(tuple(full.get(c.name) for c in table.columns))
        # Stored tables enforce nothing, so every column accepts NULL, as Parquet reads do.
        schema = StructType([StructField(f.name, f.dataType, True, f.metadata) for f in table.schema().fields])
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(**frames)


def shipment(sid: int, **kw) -> dict:
    """A clean delivered shipment of customer 1 between locations 1 and 2, unless overridden."""
    base = {
        "shipment_id": sid,
        "reference_number": f"REF-{sid}",
        "customer_id": 1,
        "driver_id": 1,
        "vehicle_id": 1,
        "origin_location_id": 1,
        "destination_location_id": 2,
        "scheduled_pickup_at": ts("2026-03-01 08:00:00"),
        "actual_pickup_at": ts("2026-03-01 08:00:00"),
        "scheduled_delivery_at": ts("2026-03-02 08:00:00"),
        "actual_delivery_at": ts("2026-03-02 07:00:00"),
        "cargo_type": "DAIRY",
        "weight_kg": d("1000.00"),
        "agreed_revenue": d("100.00"),
        "estimated_cost": d("60.00"),
        "required_temperature_c": d("2.00"),
        "source_system": "TMS",
    }
    base.update(kw)
    return base


def customer(cid: int, **kw) -> dict:
    base = {"customer_id": cid, "customer_name": f"Customer {cid}", "customer_type": "RETAILER", "active": True}
    base.update(kw)
    return base


def event(status_id: int, sid: int, status: str, when: str, notes: str | None = None) -> dict:
    return {"status_id": status_id, "shipment_id": sid, "status": status, "status_time": ts(when), "notes": notes}


def reading(rid: int, sid: int, temp: str, when: str = "2026-03-01 12:00:00", sensor: str = "LG-00001") -> dict:
    return {"reading_id": rid, "shipment_id": sid, "recorded_at": ts(when), "temperature_c": d(temp), "sensor_id": sensor}


def invoice(iid: int, sid: int, status: str, due: str, amount: str = "100.00", paid_at=None) -> dict:
    return {
        "invoice_id": iid,
        "invoice_number": f"INV-{iid}",
        "shipment_id": sid,
        "invoice_date": dt.date(2026, 3, 3),
        "due_date": dt.date.fromisoformat(due),
        "amount": d(amount),
        "payment_status": status,
        "paid_at": paid_at,
    }


def location(lid: int, city: str = "Springfield", **kw) -> dict:
    base = {"location_id": lid, "city": city, "province_state": "ON", "country": "Canada"}
    base.update(kw)
    return base
