from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.support import evaluate
from tillworks.functions.arithmetic import percentage, ratio, rounded_quotient


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (-20, -4, -3, 1, 2, 7, 100)
    ]
    expected = [
        int((Decimal(numerator) / denominator).quantize(1, ROUND_HALF_UP))
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(
            spark, "a bigint, b bigint", pairs, rounded_quotient(F.col("a"), F.col("b"))
        )
        == expected
    )


def test_ratio_avoids_double_rounding(spark):
    cases = [
        (Decimal("100.00"), 20_001),
        (Decimal("100.00"), 20_000),
        (Decimal("1.00"), 0),
        (None, 0),
    ]
    means = evaluate(
        spark, "total decimal(22,2), n bigint", cases, ratio(F.col("total"), F.col("n"))
    )
    assert means == [Decimal("0.00"), Decimal("0.01"), None, None]


def test_largest_percentage_change_does_not_overflow(spark):
    pct_change = percentage(F.col("new") - F.col("old"), F.col("old"), "decimal(18,2)")
    extremes = [(Decimal("-9999999999.99"), Decimal("0.01"))]
    assert evaluate(
        spark, "new decimal(12,2), old decimal(12,2)", extremes, pct_change
    ) == [Decimal(-(10**14))]
