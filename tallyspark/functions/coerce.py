"""Conversion of raw insert values to the stored column types.

A value that cannot be converted becomes NULL; callers flag non-NULL inputs
whose output is NULL as coercion failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """Surrounding white space ignored, then exactly yyyy-MM-dd and a real date."""
    trimmed = F.regexp_replace(_col(text), r"(?U)\A\s+|\s+\z", "")
    return F.when(
        trimmed.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(trimmed, "yyyy-MM-dd")
    )


def money_from_double(value, precision: int, scale: int = 2) -> Column:
    """A double written with 15 significant digits, rounded half away from zero.

    NULL when the rounded value needs more digits than DECIMAL(precision, scale)
    holds, or the double is not finite.
    """
    fifteen_digits = F.format_string("%.14e", _col(value))
    rounded = F.round(fifteen_digits.try_cast(T.DecimalType(38, 18)), scale)
    return rounded.try_cast(T.DecimalType(precision, scale))


def int_from_long(value) -> Column:
    """A 64-bit integer as INT, NULL outside the 32-bit range."""
    c = _col(value)
    return F.when(c.between(INT_MIN, INT_MAX), c.cast(T.IntegerType()))


def failed_columns(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Sorted names of columns whose input is non-NULL but whose output is NULL."""
    flags = [F.when(src.isNotNull() & out.isNull(), F.lit(name)) for name, src, out in sorted(pairs)]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))
