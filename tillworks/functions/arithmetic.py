"""Exact division for money and rates.

Spark rounds a decimal quotient to a fixed scale, so double rounding can be off by a cent: a mean
of 0.00499975 becomes 0.005000 and then 0.01. These functions use integer division and round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"


def truncated_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, half away from zero. Return null if the divisor is zero."""
    # The first decimal digit determines the rounding direction, so truncating after it is safe.
    tenths = truncated_quotient(dividend * 10, F.nullif(F.lit(divisor), F.lit(0)))
    return truncated_quotient(F.round(tenths, -1), 10)


def ratio(dividend: Column, divisor: Column, result_type: str = MONEY_TYPE) -> Column:
    """Divide and round to two decimal places, half away from zero. Return null if the divisor is zero."""
    return (rounded_quotient(dividend * 100, divisor) * F.lit(Decimal("0.01"))).cast(
        result_type
    )


def percentage(part: Column, total: Column, result_type: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(part * 100, total, result_type)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero, for sums over empty input and counts missing after an outer join."""
    return F.coalesce(value, F.lit(0))
