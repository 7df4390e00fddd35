"""Reports over the costed sales lines: profit by model, option, brand, day and market.

Every report aggregates the costing job's rows (``costed_rows``, one lazy
plan) with Spark's hash aggregation, so partial sums are combined map-side
and a hot option or model never lands whole in one task.  Windows only
run over already-aggregated tables (one row per option, model or day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import missing_to_null
from optcost.functions.time import utc_date, utc_year
from optcost.operators.costing import COST_ROW_FOUND, EXACT_COST
from optcost.operators.joins import broadcast_if_small
from optcost.operators.lookup import vehicle_line_join
from optcost.plans.costing_job import COSTED_ROWS_CTE, costed_rows
from optcost.session import stage
from optcost.sources import tables



def lines_count() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def revenue_sum() -> F.Column:
    return F.sum(S.SALES_PRICE).alias("revenue")


def cost_sum() -> F.Column:
    return F.sum(S.PRODUCTION_COST).alias("cost")


def profit_sum() -> F.Column:
    return F.sum(S.PROFIT).alias("profit")


def has_exact_cost() -> F.Column:
    """True when the line's catalog cost is present (neither null nor NaN)."""
    return missing_to_null(EXACT_COST).isNotNull()


def lined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Costed rows with brand, platform and display name of their vehicle line."""
    return vehicle_line_join(costed_rows(spark, tables_dir), tables.vehicle_lines(spark, tables_dir))


# --- profit by model, option, brand ----------------------------------------------

def profit_by_model(costed: DataFrame) -> DataFrame:
    """Lines, revenue, cost, profit and margin per model code (null code its own row)."""
    agg = costed.groupBy(S.MODEL_CODE).agg(lines_count(), revenue_sum(), cost_sum(), profit_sum())
    return agg.withColumn("margin", F.col("profit") / F.col("revenue"))


def run_profit_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_by_model(costed_rows(spark, tables_dir))


PROFIT_BY_MODEL_SQL = COSTED_ROWS_CTE + """
SELECT Model_Code, count(*) AS lines, sum(Sales_Price) AS revenue, sum(production_cost) AS cost,
       sum(profit) AS profit, sum(profit) / sum(Sales_Price) AS margin
FROM costed GROUP BY Model_Code"""


def profit_by_brand_platform(lined: DataFrame) -> DataFrame:
    """Lines, revenue, cost and profit per (brand, platform); unmatched lines form the null group."""
    return lined.groupBy(S.BRAND, S.PLATFORM).agg(lines_count(), revenue_sum(), cost_sum(), profit_sum())


def run_profit_by_brand_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_by_brand_platform(lined_rows(spark, tables_dir))


LINED_CTE = COSTED_ROWS_CTE + """,
lined AS (
  SELECT c.*, v.brand, v.platform, v.nameplate_display
  FROM costed c LEFT JOIN vehicle_lines v ON c.Model_Code = v.nameplate_code
)
"""

VEHICLE_LINE_JOIN_SQL = LINED_CTE + """
SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
       Model_Code, production_cost, profit, brand, platform, nameplate_display
FROM lined"""

PROFIT_BY_BRAND_PLATFORM_SQL = LINED_CTE + """
SELECT brand, platform, count(*) AS lines, sum(Sales_Price) AS revenue, sum(production_cost) AS cost,
       sum(profit) AS profit
FROM lined GROUP BY brand, platform"""


def profit_by_option(costed: DataFrame) -> DataFrame:
    """Per option code: lines, distinct vehicles, revenue, cost, profit and exactly costed lines."""
    return costed.groupBy(S.OPTIONS_CODE).agg(
        lines_count(),
        F.countDistinct(S.VIN).alias("vehicles"),
        revenue_sum(),
        cost_sum(),
        profit_sum(),
        F.count_if(has_exact_cost()).alias("exact_lines"),
    )


def run_profit_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_by_option(costed_rows(spark, tables_dir, keep_lookup=True))


_EXACT_SQL = "(exact_cost IS NOT NULL AND NOT isnan(exact_cost))"

PROFIT_BY_OPTION_SQL = COSTED_ROWS_CTE + f"""
SELECT Options_Code, count(*) AS lines, count(DISTINCT VIN) AS vehicles, sum(Sales_Price) AS revenue,
       sum(production_cost) AS cost, sum(profit) AS profit, count(*) FILTER (WHERE {_EXACT_SQL}) AS exact_lines
FROM costed GROUP BY Options_Code"""


# --- how lines were costed ------------------------------------------------------

def cost_source_mix(costed: DataFrame) -> DataFrame:
    """Per model code and source ('exact' or 'fallback'): lines, cost and share of the model's lines."""
    source = F.when(has_exact_cost(), F.lit("exact")).otherwise(F.lit("fallback")).alias("source")
    agg = costed.groupBy(S.MODEL_CODE, source).agg(lines_count(), cost_sum())
    per_model = Window.partitionBy(S.MODEL_CODE)
    return agg.withColumn("share", F.col("lines") / F.sum("lines").over(per_model))


def run_cost_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_source_mix(costed_rows(spark, tables_dir, keep_lookup=True))


COST_SOURCE_MIX_SQL = COSTED_ROWS_CTE + f""",
mix AS (
  SELECT Model_Code, CASE WHEN {_EXACT_SQL} THEN 'exact' ELSE 'fallback' END AS source,
         count(*) AS lines, sum(production_cost) AS cost
  FROM costed GROUP BY 1, 2
)
SELECT Model_Code, source, lines, cost, lines / sum(lines) OVER (PARTITION BY Model_Code) AS share FROM mix"""


def fallback_rate_by_option(costed: DataFrame) -> DataFrame:
    """Per option code: lines, lines costed at the price share, and their rate."""
    agg = costed.groupBy(S.OPTIONS_CODE).agg(lines_count(), F.count_if(~has_exact_cost()).alias("fallback_lines"))
    return agg.withColumn("fallback_rate", F.col("fallback_lines") / F.col("lines"))


def run_fallback_rate_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fallback_rate_by_option(costed_rows(spark, tables_dir, keep_lookup=True))


FALLBACK_RATE_BY_OPTION_SQL = COSTED_ROWS_CTE + f"""
SELECT Options_Code, count(*) AS lines, count(*) FILTER (WHERE NOT {_EXACT_SQL}) AS fallback_lines,
       count(*) FILTER (WHERE NOT {_EXACT_SQL}) / count(*) AS fallback_rate
FROM costed GROUP BY Options_Code"""


def unmatched_cost_keys(costed: DataFrame) -> DataFrame:
    """(option, model code) pairs sold without a usable catalog cost, with lines and revenue.

    ``has_row`` tells a key whose catalog row exists with a missing cost from
    a key absent from the cost file.
    """
    missing = costed.filter(~has_exact_cost())
    return missing.groupBy(S.OPTIONS_CODE, S.MODEL_CODE).agg(
        lines_count(), revenue_sum(), F.bool_or(COST_ROW_FOUND).alias("has_row")
    )


def run_unmatched_cost_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_cost_keys(costed_rows(spark, tables_dir, keep_lookup=True))


UNMATCHED_COST_KEYS_SQL = COSTED_ROWS_CTE + f"""
SELECT Options_Code, Model_Code, count(*) AS lines, sum(Sales_Price) AS revenue, bool_or(cost_row_found) AS has_row
FROM costed WHERE NOT {_EXACT_SQL} GROUP BY Options_Code, Model_Code"""


def loss_making_sales(costed: DataFrame) -> DataFrame:
    """Costed lines whose production cost exceeds the price (profit strictly below 0)."""
    return costed.filter(F.col(S.PROFIT) < 0)


def run_loss_making_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loss_making_sales(costed_rows(spark, tables_dir))


_ELEVEN_SQL = """VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
       Model_Code, production_cost, profit"""

LOSS_MAKING_SALES_SQL = COSTED_ROWS_CTE + f"SELECT {_ELEVEN_SQL} FROM costed WHERE profit < 0"


def vin_option_summary(costed: DataFrame) -> DataFrame:
    """Per cleaned vehicle id: lines, distinct options, revenue, cost, profit, first and last sale."""
    return costed.groupBy(S.VIN).agg(
        lines_count(),
        F.countDistinct(S.OPTIONS_CODE).alias("distinct_options"),
        revenue_sum(),
        cost_sum(),
        profit_sum(),
        F.min(S.SOLD_AT).alias("first_sold"),
        F.max(S.SOLD_AT).alias("last_sold"),
    )


def run_vin_option_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vin_option_summary(costed_rows(spark, tables_dir))


VIN_OPTION_SUMMARY_SQL = COSTED_ROWS_CTE + """
SELECT VIN, count(*) AS lines, count(DISTINCT Options_Code) AS distinct_options, sum(Sales_Price) AS revenue,
       sum(production_cost) AS cost, sum(profit) AS profit, min(Sold_At) AS first_sold, max(Sold_At) AS last_sold
FROM costed GROUP BY VIN"""


# --- rankings -------------------------------------------------------------------

def top_options_by_profit(lined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable option codes of each brand (ties by code, null code last)."""
    per_option = lined.groupBy(S.BRAND, S.OPTIONS_CODE).agg(profit_sum())
    order = Window.partitionBy(S.BRAND).orderBy(F.col("profit").desc(), F.col(S.OPTIONS_CODE).asc_nulls_last())
    ranked = per_option.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(S.BRAND, "rank", S.OPTIONS_CODE, "profit")


def run_top_options_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_options_by_profit(lined_rows(spark, tables_dir))


TOP_OPTIONS_BY_PROFIT_SQL = LINED_CTE + """,
per_option AS (SELECT brand, Options_Code, sum(profit) AS profit FROM lined GROUP BY brand, Options_Code),
ranked AS (
  SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY profit DESC, Options_Code ASC NULLS LAST) AS INTEGER) AS rank,
         Options_Code, profit
  FROM per_option
)
SELECT brand, rank, Options_Code, profit FROM ranked WHERE rank <= 10"""


def _exact_sum(column: str) -> F.Column:
    return F.sum(F.col(column).cast("decimal(20,6)")).cast("decimal(20,6)")


def margin_rank_in_model(costed: DataFrame) -> DataFrame:
    """Per (model code, option): revenue, profit, margin and the margin's rank within the model.

    Ranks compare the ratios of exact decimal sums.  Floating-point sums of
    equal ratios (for instance every line at the flat fallback share) may
    differ in their last bits and would not tie.
    """
    exact = (_exact_sum(S.PROFIT) / F.nullif(_exact_sum(S.SALES_PRICE), F.lit(0))).alias("_exact_margin")
    agg = costed.groupBy(S.MODEL_CODE, S.OPTIONS_CODE).agg(revenue_sum(), profit_sum(), exact)
    agg = agg.withColumn("margin", F.col("profit") / F.col("revenue"))
    order = Window.partitionBy(S.MODEL_CODE).orderBy(F.col("_exact_margin").desc())
    return agg.withColumn("margin_rank", F.rank().over(order).cast("int")).drop("_exact_margin")


def run_margin_rank_in_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_rank_in_model(costed_rows(spark, tables_dir))


MARGIN_RANK_IN_MODEL_SQL = COSTED_ROWS_CTE + """,
agg AS (
  SELECT Model_Code, Options_Code, sum(Sales_Price) AS revenue, sum(profit) AS profit,
         sum(profit) / sum(Sales_Price) AS margin
  FROM costed GROUP BY Model_Code, Options_Code
)
SELECT Model_Code, Options_Code, revenue, profit, margin,
       CAST(rank() OVER (PARTITION BY Model_Code ORDER BY round(margin, 9) DESC) AS INTEGER) AS margin_rank
FROM agg"""


# --- time -----------------------------------------------------------------------

def daily_profit(costed: DataFrame) -> DataFrame:
    """Lines, revenue, cost and profit per UTC date of sale (null dates form one row)."""
    return costed.groupBy(utc_date(S.SOLD_AT).alias("sale_date")).agg(lines_count(), revenue_sum(), cost_sum(), profit_sum())


def run_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_profit(costed_rows(spark, tables_dir))


_UTC_DATE_SQL = "CAST(timezone('UTC', Sold_At) AS DATE)"

DAILY_PROFIT_SQL = COSTED_ROWS_CTE + f"""
SELECT {_UTC_DATE_SQL} AS sale_date, count(*) AS lines, sum(Sales_Price) AS revenue,
       sum(production_cost) AS cost, sum(profit) AS profit
FROM costed GROUP BY 1"""


def running_profit_by_day(costed: DataFrame) -> DataFrame:
    """Daily profit and cumulative profit to date, over lines with a sale time.

    The running sum is a window over the daily totals, one row per calendar
    day, so its size is bounded by the length of the sales period.
    """
    days = costed.filter(F.col(S.SOLD_AT).isNotNull()).groupBy(utc_date(S.SOLD_AT).alias("sale_date")).agg(profit_sum())
    to_date = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cum_profit", F.sum("profit").over(to_date))


def run_running_profit_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_profit_by_day(costed_rows(spark, tables_dir))


RUNNING_PROFIT_BY_DAY_SQL = COSTED_ROWS_CTE + f""",
days AS (SELECT {_UTC_DATE_SQL} AS sale_date, sum(profit) AS profit FROM costed WHERE Sold_At IS NOT NULL GROUP BY 1)
SELECT sale_date, profit, sum(profit) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_profit
FROM days"""


def market_year_pivot(costed: DataFrame, years: tuple[int, ...] = (2025, 2026)) -> DataFrame:
    """Profit per market with one column per UTC sales year and one for lines without a date."""
    year = utc_year(S.SOLD_AT)
    cols = [F.sum(F.when(year == y, F.col(S.PROFIT))).alias(f"profit_{y}") for y in years]
    cols.append(F.sum(F.when(F.col(S.SOLD_AT).isNull(), F.col(S.PROFIT))).alias("profit_no_date"))
    return costed.groupBy(S.MARKET).agg(*cols)


def run_market_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_year_pivot(costed_rows(spark, tables_dir))


MARKET_YEAR_PIVOT_SQL = COSTED_ROWS_CTE + """
SELECT Market,
       sum(profit) FILTER (WHERE year(timezone('UTC', Sold_At)) = 2025) AS profit_2025,
       sum(profit) FILTER (WHERE year(timezone('UTC', Sold_At)) = 2026) AS profit_2026,
       sum(profit) FILTER (WHERE Sold_At IS NULL) AS profit_no_date
FROM costed GROUP BY Market"""


def profit_rollup_brand_model(lined: DataFrame) -> DataFrame:
    """Profit by (brand, model code) with brand subtotals and a grand total, labelled by level."""
    agg = lined.rollup(S.BRAND, S.MODEL_CODE).agg(lines_count(), revenue_sum(), profit_sum(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("model"))
        .when(F.col("_gid") == 1, F.lit("brand"))
        .otherwise(F.lit("total"))
    )
    return agg.select(level.alias("level"), S.BRAND, S.MODEL_CODE, "lines", "revenue", "profit")


def run_profit_rollup_brand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_rollup_brand_model(lined_rows(spark, tables_dir))


PROFIT_ROLLUP_BRAND_MODEL_SQL = LINED_CTE + """
SELECT CASE grouping(brand, Model_Code) WHEN 0 THEN 'model' WHEN 1 THEN 'brand' ELSE 'total' END AS level,
       brand, Model_Code, count(*) AS lines, sum(Sales_Price) AS revenue, sum(profit) AS profit
FROM lined GROUP BY ROLLUP (brand, Model_Code)"""


# --- coverage -------------------------------------------------------------------

def model_code_coverage(costed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per model code: lines, and whether the vehicle-line dimension knows the code."""
    per_code = costed.groupBy(S.MODEL_CODE).agg(lines_count())
    known = broadcast_if_small(lines.select(F.col(S.NAMEPLATE_CODE).alias("_known_code")).distinct())
    joined = per_code.join(known, F.col(S.MODEL_CODE) == F.col("_known_code"), "left")
    return joined.select(S.MODEL_CODE, "lines", F.col("_known_code").isNotNull().alias("known"))


def run_model_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_code_coverage(costed_rows(spark, tables_dir), tables.vehicle_lines(spark, tables_dir))


MODEL_CODE_COVERAGE_SQL = COSTED_ROWS_CTE + """
SELECT Model_Code, count(*) AS lines,
       coalesce(bool_or(Model_Code IN (SELECT nameplate_code FROM vehicle_lines)), false) AS known
FROM costed GROUP BY Model_Code"""


#: Totals per cleaned vehicle id over the costed lines.
VIN_TOTALS_SQL = COSTED_ROWS_CTE + """
SELECT VIN, count(*) AS lines, sum(Sales_Price) AS revenue, sum(profit) AS profit FROM costed GROUP BY VIN"""

#: Hourly windows of costed lines that landed within 48 hours of the sale.
HOURLY_PROFIT_SQL = COSTED_ROWS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', Sold_At)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', Sold_At)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, sum(Sales_Price) AS revenue, sum(profit) AS profit
FROM costed
WHERE Sold_At IS NOT NULL AND epoch_us(Loaded_At) - epoch_us(Sold_At) <= 48 * 3600000000
GROUP BY 1, 2"""


# --- dealers --------------------------------------------------------------------

def profit_by_dealer(costed: DataFrame) -> DataFrame:
    """Per dealer code: lines, revenue, cost, profit and the dealer's share of all revenue.

    Dealers are skewed (a few sell most lines); the grouped sums combine
    map-side, and the grand total is one sum over the staged per-dealer table.
    """
    dealers = stage(
        costed.groupBy(S.DEALER_CODE).agg(lines_count(), revenue_sum(), cost_sum(), profit_sum()), "dealer-totals"
    )
    total = dealers.agg(F.sum("revenue")).first()[0]
    return dealers.withColumn("revenue_share", F.col("revenue") / F.lit(total).cast("double"))


def run_profit_by_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_by_dealer(costed_rows(spark, tables_dir))


PROFIT_BY_DEALER_SQL = COSTED_ROWS_CTE + """
SELECT Dealer_Code, count(*) AS lines, sum(Sales_Price) AS revenue, sum(production_cost) AS cost,
       sum(profit) AS profit, sum(Sales_Price) / sum(sum(Sales_Price)) OVER () AS revenue_share
FROM costed GROUP BY Dealer_Code"""
