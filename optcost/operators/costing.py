"""Production cost and profit of sales lines.

The default rule has two tiers: the exact catalog cost of the line's
(option, model code), else a fixed share (45%) of the price.  The opt-in
cascade adds a zero cost for free or refunded lines and the option's
average cost before the price share.  Everything is one lazy plan: a
projection, a filter and one or two left joins against small lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import (
    FALLBACK_RATIO,
    cost_fallback,
    missing_to_null,
    profit,
    zero_cost_for_free,
)
from optcost.operators.cleaning import clean_vin, drop_null_price, extract_model_code, filter_positive_price
from optcost.operators.dedup import dedup_rows
from optcost.operators.lookup import (
    LOOKUP_AVG,
    LOOKUP_COST,
    LOOKUP_FOUND,
    attach_exact_cost,
    attach_option_average,
    counted_costs,
    option_averages,
)

#: Extra columns ``enrich_sales(..., keep_lookup=True)`` returns for reports.
EXACT_COST = "exact_cost"
COST_ROW_FOUND = "cost_row_found"


def _exact_costed(sales: DataFrame, costs: DataFrame) -> DataFrame:
    coded = extract_model_code(sales)
    return attach_exact_cost(coded, counted_costs(costs))


def enrich_sales(
    sales: DataFrame,
    costs: DataFrame,
    ratio: float = FALLBACK_RATIO,
    keep_lookup: bool = False,
) -> DataFrame:
    """Cost each sold option and keep the lines with a positive price.

    Adds ``Model_Code`` (first model code in the text, else the text),
    ``production_cost`` (the keep-first exact cost, matched null-safely on
    option and model code, else ``price * ratio``; a cost of 0 stays 0) and
    ``profit`` (price minus cost, unrounded).  Lines whose price is zero,
    negative, null or NaN are dropped; repeated lines stay repeated.

    With ``keep_lookup`` the result also carries ``exact_cost`` (the matched
    cost, NaN kept) and ``cost_row_found`` (whether a counted cost row
    matched), which the reports use to tell exact from fallback costing.
    """
    cols = sales.columns
    positive = filter_positive_price(sales)
    joined = _exact_costed(positive, costs)
    cost = cost_fallback(F.col(LOOKUP_COST), F.col(S.SALES_PRICE), ratio)
    out = joined.withColumn(S.PRODUCTION_COST, cost).withColumn(
        S.PROFIT, profit(S.SALES_PRICE, S.PRODUCTION_COST)
    )
    extra = []
    if keep_lookup:
        extra = [F.col(LOOKUP_COST).alias(EXACT_COST), F.col(LOOKUP_FOUND).alias(COST_ROW_FOUND)]
    return out.select(*[F.col(c) for c in cols], *[F.col(c) for c in S.DERIVED_COLUMNS], *extra)


def costed_sales(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO, keep_lookup: bool = False) -> DataFrame:
    """The costing job's rules as one lazy plan: clean ids, drop repeated lines, cost.

    Equal to the rows the batch job writes; the reports aggregate over it.
    """
    return enrich_sales(dedup_rows(clean_vin(sales)), costs, ratio, keep_lookup)


def cost_fallback_frame(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Per sales line: price, the matched cost (null when none) and the two-tier cost.

    No price rule applies here: a missing price with no exact cost gives null.
    """
    joined = _exact_costed(sales, costs)
    return joined.select(
        F.col(S.SALES_PRICE),
        F.col(LOOKUP_COST).alias(S.MATERIAL_COST),
        cost_fallback(F.col(LOOKUP_COST), F.col(S.SALES_PRICE), ratio).alias(S.PRODUCTION_COST),
    )


def zero_cost_override(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Every sales line with its two-tier cost, forced to 0 where the price is zero or negative."""
    cols = sales.columns
    joined = _exact_costed(sales, costs)
    cost = zero_cost_for_free(cost_fallback(F.col(LOOKUP_COST), F.col(S.SALES_PRICE), ratio), S.SALES_PRICE)
    return joined.select(*[F.col(c) for c in cols], cost.alias(S.PRODUCTION_COST))


def row_profit(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Per sales line: price, the zero-overridden cost and profit (null if either is missing)."""
    costed = zero_cost_override(sales, costs, ratio)
    return costed.select(
        S.SALES_PRICE,
        S.PRODUCTION_COST,
        profit(S.SALES_PRICE, S.PRODUCTION_COST).alias(S.PROFIT),
    )


def cascade_cost(exact: F.Column, average: F.Column, price: F.Column, ratio: float = FALLBACK_RATIO) -> F.Column:
    """Four tiers: null for a missing price, 0 when price <= 0, exact cost, option average, price share."""
    p = missing_to_null(price)
    tiered = F.coalesce(missing_to_null(exact), missing_to_null(average), p * F.lit(float(ratio)))
    return F.when(p.isNull(), F.lit(None).cast("double")).when(p <= 0, F.lit(0.0)).otherwise(tiered)


def _cascade_joined(sales: DataFrame, costs: DataFrame) -> DataFrame:
    counted = counted_costs(costs)
    coded = extract_model_code(sales)
    with_exact = attach_exact_cost(coded, counted)
    return attach_option_average(with_exact, option_averages(costs))


def cost_cascade(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Every sales line with ``Model_Code`` and the four-tier cascade cost; no row is dropped."""
    cols = sales.columns
    joined = _cascade_joined(sales, costs)
    cost = cascade_cost(F.col(LOOKUP_COST), F.col(LOOKUP_AVG), F.col(S.SALES_PRICE), ratio)
    return joined.select(*[F.col(c) for c in cols], F.col(S.MODEL_CODE), cost.alias(S.PRODUCTION_COST))


def enrich_sales_cascade(sales: DataFrame, costs: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Opt-in costing: the cascade cost, dropping only lines with a missing price.

    Free and refunded lines stay, with cost 0; columns as ``enrich_sales``.
    """
    cols = sales.columns
    priced = drop_null_price(sales)
    joined = _cascade_joined(priced, costs)
    cost = cascade_cost(F.col(LOOKUP_COST), F.col(LOOKUP_AVG), F.col(S.SALES_PRICE), ratio)
    out = joined.withColumn(S.PRODUCTION_COST, cost).withColumn(S.PROFIT, profit(S.SALES_PRICE, S.PRODUCTION_COST))
    return out.select(*[F.col(c) for c in cols], *[F.col(c) for c in S.DERIVED_COLUMNS])
