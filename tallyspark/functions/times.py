"""Calendar days of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(instant) -> Column:
    """The UTC day that a timestamp falls on."""
    micros = F.unix_micros(F.col(instant) if isinstance(instant, str) else instant)
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))
