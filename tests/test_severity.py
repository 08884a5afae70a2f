"""The exception score and the check of cancelled shipments on made-up rows with known results."""

from frostline.operators import quality, reports
from tests.builders import customer, event, invoice, make_tables, reading, shipment, ts

LATE, OPEN = {"actual_delivery_at": ts("2026-03-05 00:00:00")}, {"actual_delivery_at": None}


def test_each_problem_adds_its_score(spark):
    shipments = [
        shipment(1), shipment(2, **LATE), shipment(3), shipment(4), shipment(5, **OPEN), shipment(6, **OPEN), shipment(7, **LATE), shipment(8, **LATE),
    ]
    last = {1: "DELIVERED", 2: "DELIVERED", 3: "DELIVERED", 4: "DELIVERED", 5: "DELAYED", 6: "IN_TRANSIT", 7: "DELAYED"}
    t = make_tables(
        spark,
        customers=[customer(1)],
        shipments=shipments,
        shipment_status_history=[event(i, i, status, "2026-03-02 00:00:00") for i, status in last.items()],
        # 5.00 is exactly at the threshold
        temperature_readings=[reading(1, 1, "5.00"), reading(2, 3, "5.01"), reading(3, 7, "-9.00"), reading(3, 7, "-9.00"), reading(4, 7, "8.00")],
        invoices=[invoice(1, 4, "OVERDUE", "2026-04-01"), invoice(2, 7, "OVERDUE", "2026-04-01"), invoice(3, 1, "PENDING", "2026-04-01")],
    )
    out = [(r.reference_number, r.latest_status, r.temperature_excursions, r.payment_status, r.severity_score) for r in reports.exception_severity_report(t).collect()]
    assert out == [
        ("REF-7", "DELAYED", 2, "OVERDUE", 9),  # late, too cold and warm, unpaid
        ("REF-3", "DELIVERED", 1, None, 4),
        ("REF-2", "DELIVERED", 0, None, 3),
        ("REF-4", "DELIVERED", 0, "OVERDUE", 2),
        ("REF-5", "DELAYED", 0, None, 2),
    ]


def test_cancelled_shipments_with_any_activity_count_once(spark):
    idle = {"driver_id": None, "vehicle_id": None, "actual_pickup_at": None, "actual_delivery_at": None}
    shipments = [shipment(1, **idle), shipment(2), *(shipment(i + 3, **idle | {c: shipment(0)[c]}) for i, c in enumerate(idle)), shipment(9)]
    events = [event(i, i, "CANCELLED", "2026-03-01 00:00:00") for i in range(1, 8)] + [event(20, 2, "CANCELLED", "2026-03-02 00:00:00"), event(21, 9, "cancelled", "2026-03-02 00:00:00")]
    assert quality.dq_cancelled_with_activity(make_tables(spark, shipments=shipments, shipment_status_history=events)).first().issue_count == 5
