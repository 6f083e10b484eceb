"""Column formulas shared by the analyses.

Money is kept in exact decimals end to end: a line's quantity times its own
price has scale 2, times ``1 - discount`` scale 4, and sums stay exact.
Rounding to cents happens once, after aggregation, half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


SUM_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(38,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "list_price",
                 discount: str | Column = "discount") -> Column:
    """Net amount of a line on its own price: quantity x price x (1 - discount).

    NULL when any part is NULL, so sums skip such lines.
    """
    return _c(quantity) * _c(price) * (F.lit(Decimal("1")) - _c(discount))


def line_discount(quantity: str | Column = "quantity", price: str | Column = "list_price",
                  discount: str | Column = "discount") -> Column:
    """Money taken off a line: quantity x price x discount."""
    return _c(quantity) * _c(price) * _c(discount)


def line_gross(quantity: str | Column = "quantity", price: str | Column = "list_price") -> Column:
    return _c(quantity) * _c(price)


def exact_sum(col: str | Column) -> Column:
    """Sum of scale-4 money, typed decimal(38,4)."""
    return F.sum(_c(col)).cast(SUM_TYPE)


def cents(col: str | Column) -> Column:
    """Round half up to 2 decimals, typed decimal(38,2)."""
    return F.round(_c(col).cast(SUM_TYPE), 2).cast(CENTS_TYPE)


def money_ratio_cents(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator rounded half up to cents; NULL when the denominator is 0.

    The operands are cast so that Spark keeps 14 decimals in the quotient before
    the single rounding step, instead of the default 6.
    """
    num = _c(numerator).cast("decimal(28,4)")
    den = _c(denominator).cast("decimal(19,0)")
    return F.round(F.try_divide(num, den), 2).cast(CENTS_TYPE)


def percent_cents(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a count share, rounded half up to 2 decimals."""
    num = (_c(part).cast("decimal(20,0)") * F.lit(Decimal("100")))
    den = _c(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast(CENTS_TYPE)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Plain double ratio, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole months elapsed from ``start`` to ``end``.

    12 x year difference + month difference, minus 1 when the end's day of
    month is less than the start's (31 January to 28 February is 0 months).
    """
    a, b = _c(start), _c(end)
    return (
        (F.year(b) - F.year(a)) * 12
        + (F.month(b) - F.month(a))
        - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)
    ).cast("bigint")


def month_start(date: str | Column) -> Column:
    return F.trunc(_c(date), "month")
