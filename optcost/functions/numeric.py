"""Costing arithmetic on prices and material costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optcost.functions.util import as_column

# Share of the sales price used as production cost when no catalog cost applies.
FALLBACK_RATIO = 0.45


def missing_to_null(col: Column | str) -> Column:
    """Turn NaN into null so that it counts as a missing value.

    In Spark ``NaN > 0`` is true, ``coalesce`` keeps NaN and ``avg``
    propagates it; the costing rules treat NaN like a missing number.
    """
    c = as_column(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def cost_fallback(cost: Column | str, price: Column | str, ratio: float = FALLBACK_RATIO) -> Column:
    """The matched cost when present, else ``price * ratio``; a cost of 0 stays 0."""
    return F.coalesce(missing_to_null(cost), missing_to_null(price) * F.lit(float(ratio)))


def zero_cost_for_free(cost: Column | str, price: Column | str) -> Column:
    """Zero cost where the price is zero or negative; a missing price leaves the cost alone."""
    return F.when(missing_to_null(price) <= 0, F.lit(0.0)).otherwise(as_column(cost))


def profit(price: Column | str, cost: Column | str) -> Column:
    """Price minus production cost, unrounded; null when either side is missing."""
    return missing_to_null(price) - missing_to_null(cost)


def positive(col: Column | str) -> Column:
    """True for a strictly positive number; false for zero, negatives, null and NaN."""
    c = missing_to_null(col)
    return F.coalesce(c > 0, F.lit(False))
