"""Shared fixtures: one local Spark session, the test-table folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


TABLE_NAMES = (
    "customers",
    "locations",
    "drivers",
    "vehicles",
    "shipments",
    "shipment_status_history",
    "temperature_readings",
    "invoices",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from frostline.session import get_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = get_session(
        "local[8]",
        app="frostline-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    def folder(name: str) -> str:
        return os.path.join(data_root(), name)

    return folder


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    """A text form in which equal values of either engine look the same."""
    if value is None:
        return "∅"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Decimal):
        text = format(value.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def canonical_rows(rows) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in rows]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """The plans of the tables that a store writes, by their columns, with joins planned as for large tables."""
    from frostline.plans import store

    plans, write = [], store.write_table

    def recorded(df, path):
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        write(df, path)

    monkeypatch.setattr(store, "write_table", recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
