"""Data-quality reports: repeated lines, rejected lines, id collisions, cost-file conflicts.

These answer "what did the costing job throw away, and why" and "where is
the input dirty".  All are aggregations (combined map-side) or filters;
the one exact per-group statistic (the median price) uses a two-pass
selection so that no group is sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions import INVALID_ID, normalize_id
from optcost.functions.numeric import missing_to_null, positive
from optcost.functions.time import hours_between
from optcost.operators.costing import COST_ROW_FOUND, EXACT_COST, enrich_sales
from optcost.operators.dedup import COPIES, duplicate_groups
from optcost.operators.joins import broadcast_if_small
from optcost.session import shared_folder, stage
from optcost.operators.spread import replicate
from optcost.operators.stats import exact_median
from optcost.plans.costing_job import COSTED_ROWS_CTE, costed_rows, distinct_clean_sales
from optcost.plans.operator_runs import CLEAN_SALES_CTE, KEPT_COSTS_CTE, NORMALIZED_VIN_SQL, SALES_COLS_SQL
from optcost.sources import tables

# --- repeated and rejected lines --------------------------------------------------


def duplicate_sales_report(sales: DataFrame) -> DataFrame:
    """Sales lines stored more than once (all columns equal), with their number of copies."""
    return duplicate_groups(sales, COPIES)


def run_duplicate_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_sales_report(tables.sales(spark, tables_dir))


DUPLICATE_SALES_REPORT_SQL = f"""
SELECT {SALES_COLS_SQL}, count(*) AS copies FROM vehicle_sales GROUP BY ALL HAVING count(*) >= 2"""


def quarantine_invalid_sales(sales: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """Every sales line the costing job does not output, with the first reason it was rejected.

    Reasons, in order: ``null_vin``, ``unknown_vin``, ``duplicate`` (all but one
    copy of a repeated line), ``null_price``, ``nonpositive_price``.  With the
    job's output this accounts for every input line exactly once.

    ``distinct`` are the distinct clean lines with their number of copies, if
    they are at hand; else they are staged here, as two of the reasons read them.
    """
    cols = sales.columns
    normalized = sales.withColumn(S.VIN, normalize_id(S.VIN))
    vin = F.col(S.VIN)
    bad_id = normalized.filter(vin.isNull() | (vin == F.lit(INVALID_ID))).withColumn(
        "reason", F.when(vin.isNull(), F.lit("null_vin")).otherwise(F.lit("unknown_vin"))
    )
    if distinct is None:
        distinct = stage(distinct_clean_sales(sales), "distinct-sales")
    extra_copies = replicate(distinct.withColumn("_extra", F.col(COPIES) - 1).drop(COPIES), "_extra")
    duplicates = extra_copies.withColumn("reason", F.lit("duplicate"))
    price = missing_to_null(S.SALES_PRICE)
    survivors = distinct.drop(COPIES).filter(~positive(S.SALES_PRICE)).withColumn(
        "reason", F.when(price.isNull(), F.lit("null_price")).otherwise(F.lit("nonpositive_price"))
    )
    return bad_id.select(*cols, "reason").unionByName(duplicates.select(*cols, "reason")).unionByName(
        survivors.select(*cols, "reason")
    )


def run_quarantine_invalid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the costing job with the rejected lines written beside its output, and return these."""
    from optcost.plans.costing_job import run_costing_job

    out = shared_folder(spark, "costing-job")
    rejected = f"{out}/quarantine"
    run_costing_job(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir), [f"{out}/costed"], quarantine=rejected)
    return spark.read.parquet(rejected)


QUARANTINE_INVALID_SALES_SQL = f"""
WITH norm AS (
  SELECT {NORMALIZED_VIN_SQL} AS VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At
  FROM vehicle_sales
),
groups AS (
  SELECT {SALES_COLS_SQL}, count(*) AS n FROM norm WHERE VIN IS NOT NULL AND VIN <> '{INVALID_ID}' GROUP BY ALL
)
SELECT *, CASE WHEN VIN IS NULL THEN 'null_vin' ELSE 'unknown_vin' END AS reason
FROM norm WHERE VIN IS NULL OR VIN = '{INVALID_ID}'
UNION ALL
SELECT {SALES_COLS_SQL}, 'duplicate' AS reason FROM groups, range(n - 1)
UNION ALL
SELECT {SALES_COLS_SQL}, CASE WHEN Sales_Price IS NULL OR isnan(Sales_Price) THEN 'null_price' ELSE 'nonpositive_price' END
FROM groups WHERE NOT coalesce(Sales_Price > 0 AND NOT isnan(Sales_Price), false)"""


def stage_row_counts(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Row counts at each stage of the costing job, as (stage, rows).

    Three aggregations: over the raw sales scan, over the distinct cleaned
    lines joined to the cost lookup, and over the cost file.
    """
    vin = normalize_id(S.VIN)
    raw = sales.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(vin.isNotNull() & (vin != F.lit(INVALID_ID))).alias("clean_vin"),
    )
    from optcost.operators.cleaning import clean_vin
    from optcost.operators.dedup import dedup_rows

    distinct = dedup_rows(clean_vin(sales))
    price = missing_to_null(S.SALES_PRICE)
    costed = enrich_sales(distinct, costs, keep_lookup=True)
    exact = missing_to_null(EXACT_COST).isNotNull()
    null_key = F.col(S.OPTIONS_CODE).isNull() | F.col(S.MODEL_CODE).isNull()
    dedup_counts = distinct.agg(
        F.count(F.lit(1)).alias("dedup"),
        F.count_if(price <= 0).alias("nonpositive_price"),
        F.count_if(price.isNull()).alias("null_price"),
    )
    output_counts = costed.agg(
        F.count(F.lit(1)).alias("output"),
        F.count_if(exact).alias("exact_cost"),
        F.count_if(exact & null_key).alias("exact_null_key"),
        F.count_if(~exact).alias("fallback"),
        F.count_if(~exact & F.col(COST_ROW_FOUND)).alias("fallback_null_cost"),
    )
    from optcost.operators.dedup import dedup_keep_first

    cost_counts = costs.agg(F.count(F.lit(1)).alias("costs_raw"))
    kept_counts = dedup_keep_first(costs.select(S.SRC_ORDER, *S.COST_KEYS)).agg(F.count(F.lit(1)).alias("costs_kept"))

    def long_form(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "stage", "rows").select("stage", F.col("rows").cast("long"))

    parts = [raw, dedup_counts, output_counts, cost_counts, kept_counts]
    result = long_form(parts[0])
    for p in parts[1:]:
        result = result.unionByName(long_form(p))
    return result


def run_stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_row_counts(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir))


STAGE_ROW_COUNTS_SQL = COSTED_ROWS_CTE + f""",
{KEPT_COSTS_CTE.strip()}
SELECT 'raw' AS stage, (SELECT count(*) FROM vehicle_sales) AS rows
UNION ALL SELECT 'clean_vin', (SELECT count(*) FROM valid)
UNION ALL SELECT 'dedup', (SELECT count(*) FROM dedup)
UNION ALL SELECT 'nonpositive_price', (SELECT count(*) FROM dedup WHERE Sales_Price <= 0 AND NOT isnan(Sales_Price))
UNION ALL SELECT 'null_price', (SELECT count(*) FROM dedup WHERE Sales_Price IS NULL OR isnan(Sales_Price))
UNION ALL SELECT 'output', (SELECT count(*) FROM costed)
UNION ALL SELECT 'exact_cost', (SELECT count(*) FROM costed WHERE exact_cost IS NOT NULL AND NOT isnan(exact_cost))
UNION ALL SELECT 'exact_null_key', (SELECT count(*) FROM costed WHERE exact_cost IS NOT NULL AND NOT isnan(exact_cost)
                                     AND (Options_Code IS NULL OR Model_Code IS NULL))
UNION ALL SELECT 'fallback', (SELECT count(*) FROM costed WHERE exact_cost IS NULL OR isnan(exact_cost))
UNION ALL SELECT 'fallback_null_cost', (SELECT count(*) FROM costed WHERE (exact_cost IS NULL OR isnan(exact_cost)) AND cost_row_found)
UNION ALL SELECT 'costs_raw', (SELECT count(*) FROM option_costs)
UNION ALL SELECT 'costs_kept', (SELECT count(*) FROM kept_rows)"""


# --- ids ------------------------------------------------------------------------


def vin_normalization_collisions(sales: DataFrame) -> DataFrame:
    """Normalized vehicle ids typed in at least two stored forms, with form and row counts.

    Two aggregations: rows per stored form, then forms per normalized id;
    the first collapses a hot id before it is shuffled.
    """
    forms = sales.filter(F.col(S.VIN).isNotNull()).groupBy(S.VIN).agg(F.count(F.lit(1)).alias("_rows"))
    merged = forms.groupBy(normalize_id(S.VIN).alias(S.VIN)).agg(
        F.count(F.lit(1)).alias("raw_forms"), F.sum("_rows").cast("long").alias("rows")
    )
    return merged.filter(F.col("raw_forms") >= 2)


def run_vin_normalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vin_normalization_collisions(tables.sales(spark, tables_dir))


VIN_NORMALIZATION_COLLISIONS_SQL = f"""
SELECT {NORMALIZED_VIN_SQL} AS VIN, count(DISTINCT VIN) AS raw_forms, count(*) AS rows
FROM vehicle_sales WHERE VIN IS NOT NULL GROUP BY 1 HAVING count(DISTINCT VIN) >= 2"""


def late_sales_report(sales: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per market: lines with a sale time, how many landed more than ``late_hours`` later, longest delay."""
    timed = sales.filter(F.col(S.SOLD_AT).isNotNull()).withColumn(
        "_delay", hours_between(S.LOADED_AT, S.SOLD_AT)
    )
    agg = timed.groupBy(S.MARKET).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_hours).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return agg.select(
        S.MARKET, "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_hours"
    )


def run_late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales_report(tables.sales(spark, tables_dir))


LATE_SALES_REPORT_SQL = """
WITH timed AS (
  SELECT Market, (epoch_us(Loaded_At) - epoch_us(Sold_At)) / 3600000000.0 AS delay
  FROM vehicle_sales WHERE Sold_At IS NOT NULL
)
SELECT Market, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
       count(*) FILTER (WHERE delay > 24) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM timed GROUP BY Market"""


# --- cost file ------------------------------------------------------------------


def cost_key_conflicts(costs: DataFrame) -> DataFrame:
    """Cost-file keys with two or more rows: the winning (first) cost and the spread of all costs."""
    cost = missing_to_null(S.MATERIAL_COST)
    agg = costs.groupBy(*S.COST_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(cost).alias("distinct_costs"),
        F.min_by(S.MATERIAL_COST, S.SRC_ORDER).alias("_first"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
    )
    return agg.filter(F.col("rows") >= 2).select(
        *S.COST_KEYS, "rows", "distinct_costs", missing_to_null("_first").alias("first_cost"), "min_cost", "max_cost"
    )


def run_cost_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_key_conflicts(tables.costs(spark, tables_dir))


COST_KEY_CONFLICTS_SQL = f"""
WITH {KEPT_COSTS_CTE.strip()},
c AS (SELECT *, CASE WHEN isnan(Material_Cost) THEN NULL ELSE Material_Cost END AS cost FROM option_costs),
agg AS (
  SELECT Options_Code, Model, count(*) AS rows, count(DISTINCT cost) AS distinct_costs,
         min(cost) AS min_cost, max(cost) AS max_cost
  FROM c GROUP BY Options_Code, Model HAVING count(*) >= 2
)
SELECT a.Options_Code, a.Model, a.rows, a.distinct_costs,
       CASE WHEN isnan(k.Material_Cost) THEN NULL ELSE k.Material_Cost END AS first_cost, a.min_cost, a.max_cost
FROM agg a JOIN kept_rows k ON a.Options_Code IS NOT DISTINCT FROM k.Options_Code AND a.Model IS NOT DISTINCT FROM k.Model"""


def null_key_cost_rows(costs: DataFrame) -> DataFrame:
    """Cost rows with a missing option code or model, flagged when the costing uses them."""
    null_key = F.col(S.OPTIONS_CODE).isNull() | F.col(S.MODEL).isNull()
    rows = costs.filter(null_key)
    firsts = rows.groupBy(*S.COST_KEYS).agg(F.min(S.SRC_ORDER).alias("_first"))
    firsts = broadcast_if_small(firsts.select("_first"))
    joined = rows.join(firsts, F.col(S.SRC_ORDER) == F.col("_first"), "left")
    return joined.select(*costs.columns, F.col("_first").isNotNull().alias("counted"))


def run_null_key_cost_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_key_cost_rows(tables.costs(spark, tables_dir))


NULL_KEY_COST_ROWS_SQL = """
SELECT src_order, Options_Code, Model, Material_Cost, Cost_Note,
       src_order = min(src_order) OVER (PARTITION BY Options_Code, Model) AS counted
FROM option_costs WHERE Options_Code IS NULL OR Model IS NULL"""


def revision_tie_report(revisions: DataFrame) -> DataFrame:
    """Change-log keys with several revisions at the same instant: count, distinct outcomes, winner."""
    outcome = F.struct(F.col(S.CHANGE), missing_to_null(S.MATERIAL_COST).alias("c"), F.isnan(S.MATERIAL_COST).alias("n"))
    agg = revisions.groupBy(S.OPTIONS_CODE, S.MODEL, S.REVISED_AT).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct(outcome).alias("outcomes"),
        F.max(S.REVISION_ID).alias("winner_id"),
    )
    return agg.filter(F.col("revisions") >= 2)


def run_revision_tie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_tie_report(tables.revisions(spark, tables_dir))


REVISION_TIE_REPORT_SQL = """
SELECT Options_Code, Model, Revised_At, count(*) AS revisions,
       count(DISTINCT struct_pack(ch := Change, c := Material_Cost)) AS outcomes, max(Revision_Id) AS winner_id
FROM cost_revisions GROUP BY Options_Code, Model, Revised_At HAVING count(*) >= 2"""


# --- prices ---------------------------------------------------------------------


def price_outliers(costed: DataFrame, factor: float = 3.0) -> DataFrame:
    """Costed lines priced above ``factor`` times, or below 1/``factor`` of, their option's median price."""
    medians = exact_median(costed, [S.OPTIONS_CODE], S.SALES_PRICE, "median_price")
    medians = broadcast_if_small(medians.withColumnRenamed(S.OPTIONS_CODE, "_opt"))
    joined = costed.join(medians, F.col(S.OPTIONS_CODE).eqNullSafe(F.col("_opt")), "left")
    price, median = F.col(S.SALES_PRICE), F.col("median_price")
    out = joined.filter((price > median * F.lit(factor)) | (price < median / F.lit(factor)))
    return out.select(*costed.columns, "median_price")


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from optcost.session import stage

    # the median selection reads the costed lines three times: cost them once
    return price_outliers(stage(costed_rows(spark, tables_dir), "price-outlier-rows"))


PRICE_OUTLIERS_SQL = COSTED_ROWS_CTE + """,
med AS (SELECT Options_Code, median(Sales_Price) AS median_price FROM costed GROUP BY Options_Code)
SELECT c.VIN, c.Options_Code, c.Model_Text, c.Sales_Price, c.Dealer_Code, c.Market, c.Sold_At, c.Loaded_At,
       c.Model_Code, c.production_cost, c.profit, m.median_price
FROM costed c JOIN med m ON c.Options_Code IS NOT DISTINCT FROM m.Options_Code
WHERE c.Sales_Price > 3 * m.median_price OR c.Sales_Price < m.median_price / 3"""


#: Per sale (equal in all columns but the landing time, id cleaned), its first landing.
FIRST_ARRIVALS_SQL = CLEAN_SALES_CTE + """
SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, min(Loaded_At) AS Loaded_At
FROM valid GROUP BY VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At"""
