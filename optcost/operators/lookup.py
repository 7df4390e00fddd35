"""Cost lookups: the exact (option, model) cost, the option average and vehicle lines.

The lookup side of every join here is one row per key, so the joins keep
the sales row count.  The cost side is measured before it is broadcast
(see ``broadcast_if_small``); when it is too large Spark shuffles both
sides instead.  Helper columns use private names until the final select,
so a sales column that happens to be called ``Model`` or ``model`` never
clashes with the lookup's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import missing_to_null
from optcost.operators.dedup import dedup_keep_first
from optcost.operators.joins import broadcast_if_small, drop_exact, select_positions

LOOKUP_OPTION = "_lookup_option"
LOOKUP_MODEL = "_lookup_model"
LOOKUP_COST = "_lookup_cost"
LOOKUP_AVG = "_lookup_avg"
LOOKUP_FOUND = "_lookup_found"


def select_lookup_columns(costs: DataFrame) -> DataFrame:
    """Narrow the cost file to its two lookup keys and the cost; rows unchanged."""
    return costs.select(*S.LOOKUP_COLUMNS)


def counted_costs(costs: DataFrame) -> DataFrame:
    """The cost rows the costing uses: keep-first per (option, model), lookup columns only."""
    narrow = costs.select(S.SRC_ORDER, *S.LOOKUP_COLUMNS)
    return select_lookup_columns(dedup_keep_first(narrow))


def attach_exact_cost(
    sales: DataFrame,
    counted: DataFrame,
    option_col: str = S.OPTIONS_CODE,
    code_col: str = S.MODEL_CODE,
) -> DataFrame:
    """Left-join the counted costs on (option, model code), null matching null.

    Adds ``_lookup_model``, ``_lookup_cost`` (NaN kept) and ``_lookup_found``
    (true when a counted row matched, whatever its cost).  ``counted`` must
    hold one row per key, as ``counted_costs`` returns.
    """
    right = counted.select(
        F.col(S.OPTIONS_CODE).alias(LOOKUP_OPTION),
        F.col(S.MODEL).alias(LOOKUP_MODEL),
        F.col(S.MATERIAL_COST).alias(LOOKUP_COST),
        F.lit(True).alias(LOOKUP_FOUND),
    )
    right = broadcast_if_small(right)
    cond = F.col(option_col).eqNullSafe(F.col(LOOKUP_OPTION)) & F.col(code_col).eqNullSafe(
        F.col(LOOKUP_MODEL)
    )
    joined = sales.join(right, cond, "left")
    return joined.drop(LOOKUP_OPTION).withColumn(
        LOOKUP_FOUND, F.coalesce(F.col(LOOKUP_FOUND), F.lit(False))
    )


def cost_lookup_join(sales_with_code: DataFrame, costs: DataFrame) -> DataFrame:
    """Attach ``Model`` and ``Material_Cost`` of the counted cost row matching each sales line.

    ``sales_with_code`` carries ``Model_Code``.  Matching is case-sensitive and
    null-safe; both columns are null when nothing matches; a NaN cost stays.
    """
    joined = attach_exact_cost(sales_with_code, counted_costs(costs))
    cols = sales_with_code.columns
    names = joined.columns
    keep = [*range(len(cols)), names.index(LOOKUP_MODEL), names.index(LOOKUP_COST)]
    return select_positions(joined, keep, [*cols, S.MODEL, S.MATERIAL_COST])


def avg_material_cost(costs: DataFrame) -> DataFrame:
    """Mean material cost per non-null option code, skipping null and NaN costs.

    Called on the raw cost file it averages every row; the costing averages
    the counted (keep-first) rows instead, see ``option_averages``.
    """
    return (
        costs.filter(F.col(S.OPTIONS_CODE).isNotNull())
        .groupBy(S.OPTIONS_CODE)
        .agg(F.avg(missing_to_null(S.MATERIAL_COST)).alias(S.MATERIAL_COST))
    )


def option_averages(costs: DataFrame) -> DataFrame:
    """Mean cost per option code over the counted (keep-first) cost rows."""
    return avg_material_cost(counted_costs(costs))


def attach_option_average(sales: DataFrame, averages: DataFrame, option_col: str = S.OPTIONS_CODE) -> DataFrame:
    """Left-join the per-option average as ``_lookup_avg`` (plain equality: no null key)."""
    right = averages.select(
        F.col(S.OPTIONS_CODE).alias(LOOKUP_OPTION), F.col(S.MATERIAL_COST).alias(LOOKUP_AVG)
    )
    right = broadcast_if_small(right)
    joined = sales.join(right, F.col(option_col) == F.col(LOOKUP_OPTION), "left")
    return joined.drop(LOOKUP_OPTION)


def group_average_join(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Attach ``Material_Cost_avg``, the keep-first average cost of each line's option code."""
    joined = attach_option_average(sales, option_averages(costs))
    cols = sales.columns
    keep = [*range(len(cols)), joined.columns.index(LOOKUP_AVG)]
    return select_positions(joined, keep, [*cols, S.MATERIAL_COST_AVG])


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Remove exactly ``Model``, ``Material_Cost`` and ``Material_Cost_avg`` (case-sensitive)."""
    return drop_exact(df, [S.MODEL, S.MATERIAL_COST, S.MATERIAL_COST_AVG])


def vehicle_line_join(costed: DataFrame, lines: DataFrame, code_col: str = S.MODEL_CODE) -> DataFrame:
    """Add brand, platform and display name of the vehicle line whose code equals the model code.

    The match is exact (case-sensitive, untrimmed); unmatched or null codes
    get nulls.  The dimension is measured before it is broadcast.
    """
    right = lines.select(
        F.col(S.NAMEPLATE_CODE).alias("_line_code"), *[F.col(c) for c in S.VEHICLE_LINE_ATTRIBUTES]
    ).dropDuplicates(["_line_code"])
    right = broadcast_if_small(right)
    joined = costed.join(right, F.col(code_col) == F.col("_line_code"), "left")
    return joined.select(*[F.col(c) for c in costed.columns], *[F.col(c) for c in S.VEHICLE_LINE_ATTRIBUTES])
