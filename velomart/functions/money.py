"""Exact money arithmetic.

All amounts are decimals, so sums do not depend on how rows are partitioned.
A line's amount is ``quantity * list_price * (1 - discount)`` using the line's
own price; a null factor makes the amount null and sums skip it. Cents round
half up; loyalty points round the tenth of the spend to cents and then to a
whole number half to even.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Width used for sums before a division, so a quotient keeps ten decimal places.
_QUOTIENT_INPUT = "decimal(24,4)"


def line_amount(quantity: str = "quantity", price: str = "list_price", discount: str = "discount") -> Column:
    """Exact amount of one order line."""
    return F.col(quantity) * F.col(price) * (F.lit(1) - F.col(discount))


def cents(value: Column) -> Column:
    """Round half up to cents and type as money."""
    return F.round(value, 2).cast(MONEY)


def percent_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places; null for a zero or null whole."""
    quotient = F.try_divide(part.cast(_QUOTIENT_INPUT) * F.lit(100), whole.cast(_QUOTIENT_INPUT))
    return F.round(quotient, 2).cast(MONEY)


def loyalty_points_from_spend(spend: Column) -> Column:
    """Points for a lifetime spend: spend / 10 to cents half up, then whole half even."""
    tenth = spend.cast("decimal(30,4)") * F.lit(Decimal("0.1"))
    return F.bround(F.round(tenth, 2), 0).cast(MONEY)
