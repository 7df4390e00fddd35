"""Calendar functions on UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optcost.functions.util import as_column

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp (null stays null)."""
    micros = F.unix_micros(as_column(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(col: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(col))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(float(MICROS_PER_HOUR))
