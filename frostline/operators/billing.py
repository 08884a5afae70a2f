"""The monthly close: how receivables moved from one balance to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T
from frostline.sources.tables import Tables

BALANCE = DecimalType(22, 2)


def receivables_rollforward(t: Tables) -> DataFrame:
    """Per month: opening balance, billed and collected amounts, closing balance and open invoices.

    Void invoices don't count. An invoice is billed in the month of its date and collected in the UTC month in which
    it was paid; without a payment it stays open, whatever its status. Months without either are listed too. Invoices
    are summed by month first, so the running balance sees one row a month.
    """
    counted = t.invoices.where(~F.col("payment_status").eqNullSafe("VOID"))
    zero = F.lit(0).cast("decimal(12,2)")
    moves = F.array(
        F.struct(F.trunc("invoice_date", "month").alias("month"), F.col("amount").alias("billed"), zero.alias("collected"), F.lit(1).alias("opened")),
        F.struct(F.trunc(T.utc_date("paid_at"), "month").alias("month"), zero.alias("billed"), F.col("amount").alias("collected"), F.lit(-1).alias("opened")),
    )
    months = counted.select(F.inline(moves)).where("month IS NOT NULL").groupBy("month").agg(*(F.sum(c).alias(c) for c in ("billed", "collected", "opened")))
    calendar = months.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months")).select(F.explode("months").alias("month"))
    rows = calendar.join(months, "month", "left").fillna(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("billed") - F.col("collected")).over(so_far)
    return rows.select(
        "month",
        (closing - F.col("billed") + F.col("collected")).cast(BALANCE).alias("opening_balance"),
        F.col("billed").cast(BALANCE).alias("billed_amount"),
        F.col("collected").cast(BALANCE).alias("collected_amount"),
        closing.cast(BALANCE).alias("closing_balance"),
        F.sum("opened").over(so_far).alias("open_invoices"),
    ).orderBy("month")
