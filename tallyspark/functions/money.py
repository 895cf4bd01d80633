"""Exact decimal money expressions.

Prices are DECIMAL(10,2), quantities INT and discounts DECIMAL(5,2) percentages.
No float literal appears here: a Python float would turn the whole expression
into a double and lose cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import GROSS_SUM_TYPE, NET_SUM_TYPE



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(price="price", quantity="quantity") -> Column:
    """price x quantity, exact: DECIMAL(21,2)."""
    return _col(price) * _col(quantity)


def net_amount(price="price", quantity="quantity", discount="discount") -> Column:
    """price x quantity x (1 - discount/100), exact to six places.

    Written as gross x (100 - discount) x 0.01 so every step is an exact decimal
    product; NULL when the discount (or any factor) is NULL.
    """
    return gross_amount(price, quantity) * (F.lit(Decimal("100")) - _col(discount)) * F.lit(Decimal("0.01"))


def round_money(amount) -> Column:
    """Round to cents, halves away from zero (ROUND, not banker's rounding)."""
    return F.round(_col(amount), 2)


def amount_when(condition, amount) -> Column:
    """The amount where the condition holds, else 0; a NULL condition gives 0."""
    return F.when(_col(condition), _col(amount)).otherwise(F.lit(0))


def zero_if_null(amount) -> Column:
    return F.coalesce(_col(amount), F.lit(0))


def gross_sum(amount) -> Column:
    """Exact sum of gross amounts as DECIMAL(38,2)."""
    return F.sum(_col(amount)).cast(GROSS_SUM_TYPE)


def net_sum(amount) -> Column:
    """Exact sum of net amounts as DECIMAL(38,6); NULL terms are skipped."""
    return F.sum(_col(amount)).cast(NET_SUM_TYPE)
