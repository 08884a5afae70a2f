"""Exact rounding against a brute-force rational computation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostline.functions import terms as T


def half_away(fr: Fraction, scale: int) -> Decimal:
    scaled = fr * 10**scale
    magnitude = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * magnitude).scaleb(-scale).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


pairs = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9)), min_size=1, max_size=60
)


@settings(max_examples=25, deadline=None)
@given(pairs)
def test_round_ratio_matches_exact_fractions(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    out = df.select("a", "b", T.round_ratio(F.col("a"), F.col("b"), 2, DecimalType(38, 2)).alias("r")).collect()
    for r in out:
        expected = None if r["b"] == 0 else half_away(Fraction(r["a"], r["b"]), 2)
        assert r["r"] == expected, (r["a"], r["b"], r["r"], expected)


def test_mean_is_rounded_once_from_the_exact_value(spark):
    # 10,000 amounts of 0.01 among 20,001 rows: the exact mean 0.00499975 rounds to 0.00.
    df = spark.createDataFrame([(10_000 * 1, 20_001)], "cents long, n long")
    got = df.select(T.exact_mean(F.col("cents") / 100, F.col("n"), 2, DecimalType(10, 2))).first()[0]
    assert got == Decimal("0.00")


def test_half_values_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000)], "a long, b long")
    got = [r[0] for r in df.select(T.round_ratio(F.col("a"), F.col("b"), 2, DecimalType(10, 2))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01")]


def test_pct_is_null_without_a_denominator(spark):
    df = spark.createDataFrame([(0, 0), (3, 3), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(T.pct(F.col("a"), F.col("b"))).collect()]
    assert got == [None, Decimal("100.00"), Decimal("33.33")]
