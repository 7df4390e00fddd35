"""Each costing operator run on its own over a dataset folder.

Every ``run_*`` function takes ``(spark, tables_dir)``, reads the stored
tables it needs and returns the operator's output as a lazy DataFrame.
Beside each one, a ``*_SQL`` constant states the same result in plain SQL
(DuckDB dialect, tables registered under their names); the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optcost import schema as S
from optcost.functions import model_code_match, normalize_id
from optcost.functions.numeric import FALLBACK_RATIO
from optcost.functions.text import INVALID_ID, MODEL_CODE_PATTERN
from optcost.operators import cleaning, costing, dedup, lookup
from optcost.plans.costing_job import WHITESPACE_SQL, costed_rows
from optcost.sources import tables

SALES_COLS_SQL = "VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At"
NORMALIZED_VIN_SQL = f"lower(trim(VIN, {WHITESPACE_SQL}))"
MODEL_MATCH_SQL = f"nullif(regexp_extract(Model_Text, '{MODEL_CODE_PATTERN}'), '')"
MODEL_CODE_SQL = f"coalesce({MODEL_MATCH_SQL}, Model_Text)"
RATIO_SQL = f"CAST({FALLBACK_RATIO} AS DOUBLE)"


def _no_nan(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


CLEAN_SALES_CTE = f"""
WITH clean AS (
  SELECT {NORMALIZED_VIN_SQL} AS VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At
  FROM vehicle_sales
),
valid AS (SELECT * FROM clean WHERE VIN IS NOT NULL AND VIN <> '{INVALID_ID}')
"""

KEPT_COSTS_CTE = """
kept_rows AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY Options_Code, Model ORDER BY src_order) AS rn FROM option_costs)
  WHERE rn = 1
)
"""

LOOKUP_CTE = f"""
WITH {KEPT_COSTS_CTE.strip()},
coded AS (SELECT *, {MODEL_CODE_SQL} AS Model_Code FROM vehicle_sales),
looked AS (
  SELECT c.*, k.Model AS lk_model, k.Material_Cost AS lk_cost
  FROM coded c LEFT JOIN kept_rows k
    ON c.Options_Code IS NOT DISTINCT FROM k.Options_Code AND c.Model_Code IS NOT DISTINCT FROM k.Model
),
averages AS (
  SELECT Options_Code, avg({_no_nan('Material_Cost')}) AS avg_cost
  FROM kept_rows WHERE Options_Code IS NOT NULL GROUP BY Options_Code
),
cascade AS (
  SELECT l.*, a.avg_cost,
    CASE WHEN l.Sales_Price IS NULL OR isnan(l.Sales_Price) THEN NULL
         WHEN l.Sales_Price <= 0 THEN 0.0
         ELSE coalesce({_no_nan('l.lk_cost')}, a.avg_cost, l.Sales_Price * {RATIO_SQL}) END AS cascade_cost
  FROM looked l LEFT JOIN averages a ON l.Options_Code = a.Options_Code
)
"""


# --- id and text functions --------------------------------------------------

def run_clean_vin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with a normalized vehicle id; lines without a usable id dropped."""
    return cleaning.clean_vin(tables.sales(spark, tables_dir))


CLEAN_VIN_SQL = CLEAN_SALES_CTE + "SELECT * FROM valid"


def run_normalize_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored vehicle id beside its normalized form."""
    return tables.sales(spark, tables_dir).select(S.VIN, normalize_id(S.VIN).alias("vin_norm"))


NORMALIZE_ID_SQL = f"SELECT VIN, {NORMALIZED_VIN_SQL} AS vin_norm FROM vehicle_sales"


def run_model_code_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model text beside its first model-code-shaped substring (null when none)."""
    return tables.sales(spark, tables_dir).select(S.MODEL_TEXT, model_code_match(S.MODEL_TEXT).alias("model_match"))


MODEL_CODE_MATCH_SQL = f"SELECT Model_Text, {MODEL_MATCH_SQL} AS model_match FROM vehicle_sales"


def run_extract_model_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with the model code taken from the model text."""
    return cleaning.extract_model_code(tables.sales(spark, tables_dir))


EXTRACT_MODEL_CODE_SQL = f"SELECT {SALES_COLS_SQL}, {MODEL_CODE_SQL} AS Model_Code FROM vehicle_sales"


# --- filters ------------------------------------------------------------------

def run_filter_valid_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines whose stored id is present and not exactly 'unknown'."""
    return cleaning.filter_valid_ids(tables.sales(spark, tables_dir))


FILTER_VALID_IDS_SQL = f"SELECT * FROM vehicle_sales WHERE VIN IS NOT NULL AND VIN <> '{INVALID_ID}'"


def run_filter_positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with a strictly positive price."""
    return cleaning.filter_positive_price(tables.sales(spark, tables_dir))


FILTER_POSITIVE_PRICE_SQL = "SELECT * FROM vehicle_sales WHERE Sales_Price > 0 AND NOT isnan(Sales_Price)"


def run_drop_null_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with a price, free and refunded lines included."""
    return cleaning.drop_null_price(tables.sales(spark, tables_dir))


DROP_NULL_PRICE_SQL = "SELECT * FROM vehicle_sales WHERE Sales_Price IS NOT NULL AND NOT isnan(Sales_Price)"


def run_select_lookup_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost file narrowed to its lookup keys and cost."""
    return lookup.select_lookup_columns(tables.costs(spark, tables_dir))


SELECT_LOOKUP_COLUMNS_SQL = "SELECT Options_Code, Model, Material_Cost FROM option_costs"


# --- deduplication ------------------------------------------------------------

def run_dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first cost row in file order for every (option, model) pair."""
    return dedup.dedup_keep_first(tables.costs(spark, tables_dir))


DEDUP_KEEP_FIRST_SQL = f"WITH {KEPT_COSTS_CTE.strip()} SELECT src_order, Options_Code, Model, Material_Cost, Cost_Note FROM kept_rows"


def run_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales lines with exact repeats removed."""
    return dedup.dedup_rows(cleaning.clean_vin(tables.sales(spark, tables_dir)))


DEDUP_ROWS_SQL = CLEAN_SALES_CTE + "SELECT DISTINCT * FROM valid"


def run_has_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any cleaned sales line repeats another in every column."""
    return dedup.has_duplicates(cleaning.clean_vin(tables.sales(spark, tables_dir)))


HAS_DUPLICATES_SQL = (
    CLEAN_SALES_CTE
    + f"SELECT coalesce(max(n) > 1, false) AS has_duplicates FROM (SELECT count(*) AS n FROM valid GROUP BY {SALES_COLS_SQL})"
)


def run_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows before and after deduplication and how many were removed."""
    return dedup.duplicate_count(cleaning.clean_vin(tables.sales(spark, tables_dir)))


DUPLICATE_COUNT_SQL = (
    CLEAN_SALES_CTE
    + """SELECT (SELECT count(*) FROM valid) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS rows_after,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS removed"""
)


def run_empty_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cleaning leaves no sales line (the job then stops); dropping repeats cannot empty a table."""
    return dedup.empty_guard(cleaning.clean_vin(tables.sales(spark, tables_dir)))


EMPTY_GUARD_SQL = CLEAN_SALES_CTE + "SELECT count(*) = 0 AS is_empty FROM (SELECT DISTINCT * FROM valid)"


# --- lookups ------------------------------------------------------------------

def run_cost_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with its model code and the exact keep-first cost row's model and cost."""
    coded = cleaning.extract_model_code(tables.sales(spark, tables_dir))
    return lookup.cost_lookup_join(coded, tables.costs(spark, tables_dir))


COST_LOOKUP_JOIN_SQL = LOOKUP_CTE + f"SELECT {SALES_COLS_SQL}, Model_Code, lk_model AS Model, lk_cost AS Material_Cost FROM looked"


def run_group_average_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with the keep-first average cost of its option code."""
    return lookup.group_average_join(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


GROUP_AVERAGE_JOIN_SQL = LOOKUP_CTE + f"SELECT {SALES_COLS_SQL}, avg_cost AS Material_Cost_avg FROM cascade"


def run_avg_material_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean material cost per option code over the whole cost file."""
    return lookup.avg_material_cost(tables.costs(spark, tables_dir))


AVG_MATERIAL_COST_SQL = f"""SELECT Options_Code, avg({_no_nan('Material_Cost')}) AS Material_Cost
FROM option_costs WHERE Options_Code IS NOT NULL GROUP BY Options_Code"""


def run_avg_cost_after_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean material cost per option code over the keep-first cost rows the costing uses."""
    return lookup.option_averages(tables.costs(spark, tables_dir))


AVG_COST_AFTER_KEEP_FIRST_SQL = f"""WITH {KEPT_COSTS_CTE.strip()}
SELECT Options_Code, avg({_no_nan('Material_Cost')}) AS Material_Cost
FROM kept_rows WHERE Options_Code IS NOT NULL GROUP BY Options_Code"""


def run_drop_helper_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines after both lookups, with the three helper columns removed again."""
    sales = tables.sales(spark, tables_dir)
    costs = tables.costs(spark, tables_dir)
    looked = lookup.cost_lookup_join(cleaning.extract_model_code(sales), costs)
    averaged = lookup.group_average_join(looked, costs)
    return lookup.drop_helper_columns(averaged)


DROP_HELPER_COLUMNS_SQL = f"SELECT {SALES_COLS_SQL}, {MODEL_CODE_SQL} AS Model_Code FROM vehicle_sales"


def run_vehicle_line_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Costed sales lines with brand, platform and display name of their vehicle line."""
    return lookup.vehicle_line_join(costed_rows(spark, tables_dir), tables.vehicle_lines(spark, tables_dir))


# --- costing ------------------------------------------------------------------

def run_cost_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales line: price, exact cost and the two-tier production cost."""
    return costing.cost_fallback_frame(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


COST_FALLBACK_SQL = LOOKUP_CTE + f"""SELECT Sales_Price, lk_cost AS Material_Cost,
  coalesce({_no_nan('lk_cost')}, {_no_nan('Sales_Price')} * {RATIO_SQL}) AS production_cost FROM looked"""

_TWO_TIER_SQL = f"coalesce({_no_nan('lk_cost')}, {_no_nan('Sales_Price')} * {RATIO_SQL})"
_OVERRIDDEN_SQL = f"(CASE WHEN {_no_nan('Sales_Price')} <= 0 THEN 0.0 ELSE {_TWO_TIER_SQL} END)"


def run_zero_cost_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with its production cost, zero for free and refunded lines."""
    return costing.zero_cost_override(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


ZERO_COST_OVERRIDE_SQL = LOOKUP_CTE + f"SELECT {SALES_COLS_SQL}, {_OVERRIDDEN_SQL} AS production_cost FROM looked"


def run_row_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales line: price, production cost and profit."""
    return costing.row_profit(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


ROW_PROFIT_SQL = LOOKUP_CTE + f"""SELECT Sales_Price, {_OVERRIDDEN_SQL} AS production_cost,
  {_no_nan('Sales_Price')} - {_OVERRIDDEN_SQL} AS profit FROM looked"""


def run_cost_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with its model code and four-tier cascade cost."""
    return costing.cost_cascade(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


COST_CASCADE_SQL = LOOKUP_CTE + f"SELECT {SALES_COLS_SQL}, Model_Code, cascade_cost AS production_cost FROM cascade"


def run_enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales lines (no id cleaning) costed with the default two-tier rule."""
    return costing.enrich_sales(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


ENRICH_SALES_SQL = LOOKUP_CTE + f"""SELECT {SALES_COLS_SQL}, Model_Code, {_TWO_TIER_SQL} AS production_cost,
  Sales_Price - {_TWO_TIER_SQL} AS profit
FROM looked WHERE Sales_Price > 0 AND NOT isnan(Sales_Price)"""


def run_enrich_sales_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales lines costed with the opt-in cascade rule; only missing prices dropped."""
    return costing.enrich_sales_cascade(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


ENRICH_SALES_CASCADE_SQL = LOOKUP_CTE + f"""SELECT {SALES_COLS_SQL}, Model_Code, cascade_cost AS production_cost,
  Sales_Price - cascade_cost AS profit
FROM cascade WHERE Sales_Price IS NOT NULL AND NOT isnan(Sales_Price)"""


#: The sales table as it reads back from CSV: NaN prices come back as missing.
CSV_SINK_SQL = """SELECT VIN, Options_Code, Model_Text,
  CASE WHEN isnan(Sales_Price) THEN NULL ELSE Sales_Price END AS Sales_Price,
  Dealer_Code, Market, Sold_At, Loaded_At FROM vehicle_sales"""

#: The vehicle-line dimension as landed from its CSV file.
VEHICLE_LINES_SQL = "SELECT nameplate_code, brand, platform, nameplate_display FROM vehicle_lines"
