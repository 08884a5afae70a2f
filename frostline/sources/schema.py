"""Declared schemas and data contracts of the eight freight tables.

Each table is described once: its columns (type, whether a value is
required, a length limit for text, a description), its unique keys, its row
checks, its foreign keys and its column defaults. Readers, validators,
conformers and writers are all driven by these declarations, so a rule is
stated in exactly one place.

Constraint names, enumerations and limits are those of the carrier's
operational schema, so that reports of violations can be matched to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
TEXT = StringType()
TS = TimestampType()
DATE = DateType()
BOOL = BooleanType()
WEIGHT = DecimalType(10, 2)
MONEY = DecimalType(12, 2)
TEMP = DecimalType(5, 2)
YEAR = ShortType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: DataType
    required: bool = True
    max_length: int | None = None
    description: str = ""


@dataclass(frozen=True)
class Check:
    """A row rule; a row violates it only when the condition is FALSE.

    ``condition`` builds the Column lazily, so no session is needed at import;
    ``columns`` names the columns it reads.
    """

    name: str
    condition: object
    columns: tuple[str, ...] = ()

    def column(self) -> Column:
        return self.condition()


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    on_delete: str  # restrict | set_null | cascade


@dataclass(frozen=True)
class Table:
    name: str
    description: str
    columns: tuple[Col, ...]
    unique: tuple[tuple[str, tuple[str, ...]], ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The identity column: every table's first column."""
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> StructType:
        return StructType(
            [
                StructField(c.name, c.dtype, not c.required, {"comment": c.description})
                for c in self.columns
            ]
        )

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name):
    return F.col(name)


def _in(name, values):
    return lambda: _c(name).isin(*values)


# Allowed values of the enumerated columns.
CUSTOMER_TYPES = ("RETAILER", "GROWER", "DISTRIBUTOR", "MANUFACTURER", "OTHER")
VEHICLE_TYPES = ("TRACTOR", "REFRIGERATED_TRAILER", "DRY_VAN", "STRAIGHT_TRUCK")
SOURCE_SYSTEMS = ("SYNTHETIC_GENERATOR", "TMS", "EDI", "MANUAL")
STATUSES = ("CREATED", "ASSIGNED", "PICKED_UP", "IN_TRANSIT", "DELAYED", "DELIVERED", "CANCELLED")
PAYMENT_STATUSES = ("PENDING", "PAID", "OVERDUE", "VOID")

# Value written into source_system for rows that predate the column.
DEFAULT_SOURCE_SYSTEM = "SYNTHETIC_GENERATOR"

_CREATED = Col("created_at", TS, True, None, "When the row was recorded; defaults to the load time.")

CUSTOMERS = Table(
    "customers",
    "Shipper accounts that book freight.",
    (
        Col("customer_id", BIGINT, True, None, "Account identifier."),
        Col("customer_name", TEXT, True, 120, "Account name as entered."),
        Col("customer_type", TEXT, True, 30, "Kind of business."),
        Col("email", TEXT, False, 255, "Operations contact address."),
        Col("phone", TEXT, False, 30, "Operations contact number."),
        Col("active", BOOL, True, None, "Whether the account can book freight."),
        _CREATED,
    ),
    unique=(("customers_pkey", ("customer_id",)), ("customers_email_key", ("email",))),
    checks=(Check("customers_customer_type_check", _in("customer_type", CUSTOMER_TYPES), ("customer_type",)),),
    defaults={"active": True},
)

LOCATIONS = Table(
    "locations",
    "Pickup and delivery facilities of the network.",
    (
        Col("location_id", BIGINT, True, None, "Facility identifier."),
        Col("facility_name", TEXT, False, 120, "Facility name."),
        Col("address_line", TEXT, False, 180, "Street address."),
        Col("city", TEXT, True, 80, "City."),
        Col("province_state", TEXT, True, 80, "Province or state."),
        Col("country", TEXT, True, 80, "Country."),
        Col("postal_code", TEXT, False, 20, "Postal or ZIP code."),
        _CREATED,
    ),
    unique=(
        ("locations_pkey", ("location_id",)),
        ("uq_location_address", ("address_line", "city", "province_state", "country", "postal_code")),
    ),
    defaults={"country": "Canada"},
)

DRIVERS = Table(
    "drivers",
    "Drivers who can be assigned to shipments.",
    (
        Col("driver_id", BIGINT, True, None, "Driver identifier."),
        Col("first_name", TEXT, True, 60, "Given name."),
        Col("last_name", TEXT, True, 60, "Family name."),
        Col("license_number", TEXT, True, 50, "Driving licence number."),
        Col("hire_date", DATE, True, None, "First day of employment."),
        Col("active", BOOL, True, None, "Whether the driver can take loads."),
        _CREATED,
    ),
    unique=(("drivers_pkey", ("driver_id",)), ("drivers_license_number_key", ("license_number",))),
    defaults={"active": True},
)

VEHICLES = Table(
    "vehicles",
    "Tractors, trailers and trucks of the fleet.",
    (
        Col("vehicle_id", BIGINT, True, None, "Vehicle identifier."),
        Col("unit_number", TEXT, True, 30, "Fleet unit number."),
        Col("vehicle_type", TEXT, True, 40, "Kind of vehicle."),
        Col("model_year", YEAR, True, None, "Model year."),
        Col("refrigerated", BOOL, True, None, "Whether the unit can hold a temperature."),
        Col("active", BOOL, True, None, "Whether the unit is in service."),
        _CREATED,
    ),
    unique=(("vehicles_pkey", ("vehicle_id",)), ("vehicles_unit_number_key", ("unit_number",))),
    checks=(
        Check("vehicles_vehicle_type_check", _in("vehicle_type", VEHICLE_TYPES), ("vehicle_type",)),
        Check("vehicles_model_year_check", lambda: _c("model_year").between(1990, 2100), ("model_year",)),
    ),
    defaults={"refrigerated": False, "active": True},
)

SHIPMENTS = Table(
    "shipments",
    "Freight orders: who ships what between which facilities, when, and for how much.",
    (
        Col("shipment_id", BIGINT, True, None, "Shipment identifier, in booking order."),
        Col("reference_number", TEXT, True, 40, "Customer-facing shipment reference."),
        Col("customer_id", BIGINT, True, None, "Booking customer."),
        Col("driver_id", BIGINT, False, None, "Assigned driver; null when unassigned."),
        Col("vehicle_id", BIGINT, False, None, "Assigned vehicle; null when unassigned."),
        Col("origin_location_id", BIGINT, True, None, "Facility where the freight is picked up."),
        Col("destination_location_id", BIGINT, True, None, "Facility where the freight is delivered."),
        Col("scheduled_pickup_at", TS, True, None, "Planned pickup instant."),
        Col("actual_pickup_at", TS, False, None, "Actual pickup instant; null until picked up."),
        Col("scheduled_delivery_at", TS, True, None, "Planned delivery instant."),
        Col("actual_delivery_at", TS, False, None, "Actual delivery instant; null until delivered."),
        Col("cargo_type", TEXT, True, 80, "Commodity class."),
        Col("weight_kg", WEIGHT, True, None, "Gross weight in kilograms."),
        Col("agreed_revenue", MONEY, True, None, "Price agreed with the customer."),
        Col("estimated_cost", MONEY, True, None, "Estimated cost to carry."),
        Col("required_temperature_c", TEMP, False, None, "Target temperature; null for dry goods."),
        Col("source_system", TEXT, True, 30, "Integration channel the order came from."),
        _CREATED,
    ),
    unique=(("shipments_pkey", ("shipment_id",)), ("shipments_reference_number_key", ("reference_number",))),
    checks=(
        Check("shipments_weight_kg_check", lambda: _c("weight_kg") > 0, ("weight_kg",)),
        Check("shipments_agreed_revenue_check", lambda: _c("agreed_revenue") >= 0, ("agreed_revenue",)),
        Check("shipments_estimated_cost_check", lambda: _c("estimated_cost") >= 0, ("estimated_cost",)),
        Check("chk_different_locations", lambda: _c("origin_location_id") != _c("destination_location_id"), ("origin_location_id", "destination_location_id")),
        Check("chk_scheduled_timeline", lambda: _c("scheduled_delivery_at") > _c("scheduled_pickup_at"), ("scheduled_pickup_at", "scheduled_delivery_at")),
        Check(
            "chk_actual_timeline",
            lambda: _c("actual_pickup_at").isNull()
            | _c("actual_delivery_at").isNull()
            | (_c("actual_delivery_at") >= _c("actual_pickup_at")),
            ("actual_pickup_at", "actual_delivery_at"),
        ),
        Check(
            "chk_required_temperature",
            lambda: _c("required_temperature_c").isNull() | _c("required_temperature_c").between(-40, 25),
            ("required_temperature_c",),
        ),
        Check("chk_shipments_source_system", _in("source_system", SOURCE_SYSTEMS), ("source_system",)),
    ),
    foreign_keys=(
        ForeignKey("fk_shipments_customer", "customer_id", "customers", "restrict"),
        ForeignKey("fk_shipments_driver", "driver_id", "drivers", "set_null"),
        ForeignKey("fk_shipments_vehicle", "vehicle_id", "vehicles", "set_null"),
        ForeignKey("fk_shipments_origin", "origin_location_id", "locations", "restrict"),
        ForeignKey("fk_shipments_destination", "destination_location_id", "locations", "restrict"),
    ),
    defaults={"source_system": DEFAULT_SOURCE_SYSTEM},
)

STATUS_HISTORY = Table(
    "shipment_status_history",
    "Append-only lifecycle events; current status is derived from the latest one.",
    (
        Col("status_id", BIGINT, True, None, "Event identifier, in arrival order."),
        Col("shipment_id", BIGINT, True, None, "Shipment the event belongs to."),
        Col("status", TEXT, True, 30, "Lifecycle status."),
        Col("status_time", TS, True, None, "When the event happened."),
        Col("notes", TEXT, False, None, "Free-text remarks."),
        _CREATED,
    ),
    unique=(
        ("shipment_status_history_pkey", ("status_id",)),
        ("uq_shipment_status_event", ("shipment_id", "status", "status_time")),
    ),
    checks=(Check("shipment_status_history_status_check", _in("status", STATUSES), ("status",)),),
    foreign_keys=(ForeignKey("fk_status_shipment", "shipment_id", "shipments", "cascade"),),
)

READINGS = Table(
    "temperature_readings",
    "Reefer logger readings taken during temperature-controlled trips.",
    (
        Col("reading_id", BIGINT, True, None, "Reading identifier."),
        Col("shipment_id", BIGINT, True, None, "Shipment being monitored."),
        Col("recorded_at", TS, True, None, "When the logger took the reading."),
        Col("temperature_c", TEMP, True, None, "Measured temperature in degrees Celsius."),
        Col("sensor_id", TEXT, True, 50, "Logger identifier."),
        _CREATED,
    ),
    unique=(
        ("temperature_readings_pkey", ("reading_id",)),
        ("uq_sensor_reading", ("shipment_id", "sensor_id", "recorded_at")),
    ),
    checks=(Check("temperature_readings_temperature_c_check", lambda: _c("temperature_c").between(-80, 60), ("temperature_c",)),),
    foreign_keys=(ForeignKey("fk_temperature_shipment", "shipment_id", "shipments", "cascade"),),
)

INVOICES = Table(
    "invoices",
    "Customer invoices, at most one live invoice per delivered shipment.",
    (
        Col("invoice_id", BIGINT, True, None, "Invoice identifier."),
        Col("invoice_number", TEXT, True, 40, "Printed invoice number."),
        Col("shipment_id", BIGINT, True, None, "Invoiced shipment."),
        Col("invoice_date", DATE, True, None, "Issue date."),
        Col("due_date", DATE, True, None, "Payment due date."),
        Col("amount", MONEY, True, None, "Invoiced amount."),
        Col("payment_status", TEXT, True, 20, "Payment state as stored."),
        Col("paid_at", TS, False, None, "When payment arrived; only for paid invoices."),
        _CREATED,
    ),
    unique=(
        ("invoices_pkey", ("invoice_id",)),
        ("invoices_invoice_number_key", ("invoice_number",)),
        ("invoices_shipment_id_key", ("shipment_id",)),
    ),
    checks=(
        Check("invoices_amount_check", lambda: _c("amount") >= 0, ("amount",)),
        Check("invoices_payment_status_check", _in("payment_status", PAYMENT_STATUSES), ("payment_status",)),
        Check("chk_invoice_dates", lambda: _c("due_date") >= _c("invoice_date"), ("invoice_date", "due_date")),
        Check(
            "chk_paid_timestamp",
            lambda: ((_c("payment_status") == "PAID") & _c("paid_at").isNotNull())
            | ((_c("payment_status") != "PAID") & _c("paid_at").isNull()),
            ("payment_status", "paid_at"),
        ),
    ),
    foreign_keys=(ForeignKey("fk_invoice_shipment", "shipment_id", "shipments", "restrict"),),
    defaults={"payment_status": "PENDING"},
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (CUSTOMERS, LOCATIONS, DRIVERS, VEHICLES, SHIPMENTS, STATUS_HISTORY, READINGS, INVOICES)
}
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)
