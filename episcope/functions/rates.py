"""Rates, fractions and percents with NULL for a missing or zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard rounds dose fractions into decimal(5,2); anything beyond its
# largest value, 999.99, has no representation and becomes NULL.
_MAX_HUNDREDTHS = 99999


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def per_capita_ratio(num, den) -> Column:
    """Plain fraction num / den as a double; NULL on a NULL operand or zero den."""
    return F.try_divide(_c(num).cast("double"), _c(den))


def percent_rate(num, den) -> Column:
    """num / den * 100; NULL on a NULL operand or a zero denominator."""
    return per_capita_ratio(num, den) * F.lit(100.0)


def whole_percent(num, den) -> Column:
    """The fraction num / den rounded half up to 2 decimals, times 100.

    Computed exactly in integer arithmetic: the rounded number of hundredths is
    (200 * |num| + |den|) div (2 * |den|) with the sign of the quotient.
    NULL on a NULL operand, a zero denominator or a rounded fraction beyond
    999.99.
    """
    n, d = _c(num).cast("long"), _c(den).cast("long")
    a = F.abs(n) * F.lit(200) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    # a - a % b is a multiple of b, so this division is exact.
    magnitude = ((a - a % b) / b).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    hundredths = F.when(n == 0, F.lit(0)).otherwise(magnitude * sign)
    return (
        F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None))
        .when(F.abs(hundredths) > F.lit(_MAX_HUNDREDTHS), F.lit(None))
        .otherwise(hundredths)
        .cast("double")
    )


def active_cases(confirmed, recovered, deceased) -> Column:
    """confirmed - (recovered + deceased); negative after corrections."""
    return _c(confirmed) - (_c(recovered) + _c(deceased))
