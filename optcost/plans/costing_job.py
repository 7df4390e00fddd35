"""The batch costing job: clean and deduplicate sales, cost each sold option, write the result.

Plan, for a large input:

1. ``clean_vin`` is a projection and filter, fused into the scan's codegen.
2. Repeated lines are counted and removed in one aggregation over all
   columns (combined map-side, so a hot group of copies shrinks before the
   shuffle).  The distinct lines are written once as Parquet to the shared
   checkpoint folder: the counts for the run report, the empty check and
   the costing all read that copy without recomputing the shuffle, and a
   lost executor does not send the job back to the raw scan.
3. Costing is a filter on price and one left join against the keep-first
   cost lookup, broadcast when its measured size allows.
4. The costed lines are kept once and written as CSV to every destination.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import FALLBACK_RATIO
from optcost.functions.text import INVALID_ID, MODEL_CODE_PATTERN, WHITESPACE
from optcost.operators.cleaning import clean_vin
from optcost.operators.costing import enrich_sales
from optcost.operators.dedup import COPIES, count_copies
from optcost.session import shared_folder, stage
from optcost.sources import tables
from optcost.sources.csv_io import multi_sink

log = logging.getLogger(__name__)


@dataclass
class CostingRun:
    """What one run of the costing job did."""

    rows_clean: int = 0
    rows_distinct: int = 0
    stopped_empty: bool = False
    destinations: list[str] = field(default_factory=list)

    @property
    def duplicates_removed(self) -> int:
        return self.rows_clean - self.rows_distinct


def distinct_clean_sales(sales: DataFrame) -> DataFrame:
    """Cleaned sales lines, one per distinct row, with the number of copies each had."""
    return count_copies(clean_vin(sales), COPIES)


def run_costing_job(
    sales: DataFrame,
    costs: DataFrame,
    destinations: Sequence[str],
    ratio: float = FALLBACK_RATIO,
    quarantine: str | None = None,
    report: str | None = None,
) -> tuple[CostingRun, DataFrame | None]:
    """Run the costing job; return its report and the costed lines (None when stopped).

    No costed output is written when no line survives cleaning and deduplication.
    With ``quarantine``, every input line the job does not output is written
    there as Parquet with the reason it was rejected.  With ``report``, the
    run's row counts, repeated lines removed among them, are written there as
    JSON, also when the job stops.
    """
    distinct = stage(distinct_clean_sales(sales), "costing-distinct-sales", compression="zstd")
    counts = distinct.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("clean"),
        F.count(F.lit(1)).alias("distinct"),
    ).first()
    run = CostingRun(rows_clean=int(counts["clean"]), rows_distinct=int(counts["distinct"]))
    if report:
        counted = {"rows_clean": run.rows_clean, "rows_distinct": run.rows_distinct, "duplicates_removed": run.duplicates_removed}
        sales.sparkSession.createDataFrame([counted]).coalesce(1).write.mode("overwrite").json(report)
    log.info("costing job: removed %d repeated sales lines", run.duplicates_removed)
    if run.rows_distinct == 0:
        run.stopped_empty = True
        log.error("costing job: no sales line left after cleaning and deduplication; nothing written")
        _write_rejects(sales, distinct, quarantine)
        return run, None
    costed = enrich_sales(distinct.drop(COPIES), costs, ratio)
    multi_sink(costed, destinations)
    run.destinations = list(destinations)
    _write_rejects(sales, distinct, quarantine)
    return run, costed


def _write_rejects(sales: DataFrame, distinct: DataFrame, quarantine: str | None) -> None:
    if quarantine:
        from optcost.plans.quality import quarantine_invalid_sales

        quarantine_invalid_sales(sales, distinct).write.mode("overwrite").parquet(quarantine)


def transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the costing job over a dataset folder, writing CSV to two fresh destinations."""
    out = shared_folder(spark, "costing-job")
    run, costed = run_costing_job(
        tables.sales(spark, tables_dir),
        tables.costs(spark, tables_dir),
        [f"{out}/local", f"{out}/store"],
        report=f"{out}/report",
    )
    if costed is None:
        return spark.createDataFrame([], tables.sales(spark, tables_dir).schema).select(
            *S.SALES_COLUMNS,
            F.lit(None).cast("string").alias(S.MODEL_CODE),
            F.lit(None).cast("double").alias(S.PRODUCTION_COST),
            F.lit(None).cast("double").alias(S.PROFIT),
        )
    return costed


def costed_rows(spark: SparkSession, tables_dir: str, keep_lookup: bool = False) -> DataFrame:
    """The costing job's rows as a lazy plan (no writes), for reports to aggregate."""
    from optcost.operators.costing import costed_sales

    return costed_sales(tables.sales(spark, tables_dir), tables.costs(spark, tables_dir), keep_lookup=keep_lookup)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over tables registered under their names.

#: DuckDB expression for the white-space characters stripped around ids.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

#: Common table expressions deriving the costed rows of the costing job.
#: ``costed`` holds the eleven output columns plus ``exact_cost`` and ``cost_row_found``.
COSTED_ROWS_CTE = f"""
WITH clean AS (
  SELECT lower(trim(VIN, {WHITESPACE_SQL})) AS VIN, Options_Code, Model_Text, Sales_Price,
         Dealer_Code, Market, Sold_At, Loaded_At
  FROM vehicle_sales
),
valid AS (SELECT * FROM clean WHERE VIN IS NOT NULL AND VIN <> '{INVALID_ID}'),
dedup AS (SELECT DISTINCT * FROM valid),
kept AS (
  SELECT Options_Code, Model, Material_Cost, true AS found
  FROM (SELECT *, row_number() OVER (PARTITION BY Options_Code, Model ORDER BY src_order) AS rn
        FROM option_costs)
  WHERE rn = 1
),
coded AS (
  SELECT *, coalesce(nullif(regexp_extract(Model_Text, '{MODEL_CODE_PATTERN}'), ''), Model_Text) AS Model_Code
  FROM dedup
),
priced AS (
  SELECT c.*, k.Material_Cost AS exact_cost, coalesce(k.found, false) AS cost_row_found,
         coalesce(CASE WHEN isnan(k.Material_Cost) THEN NULL ELSE k.Material_Cost END,
                  c.Sales_Price * CAST({FALLBACK_RATIO} AS DOUBLE)) AS production_cost
  FROM coded c
  LEFT JOIN kept k
    ON c.Options_Code IS NOT DISTINCT FROM k.Options_Code AND c.Model_Code IS NOT DISTINCT FROM k.Model
  WHERE c.Sales_Price > 0 AND NOT isnan(c.Sales_Price)
),
costed AS (
  SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
         Model_Code, production_cost, Sales_Price - production_cost AS profit, exact_cost, cost_row_found
  FROM priced
)
"""

#: The costing job's output rows.
TRANSFORM_JOB_SQL = (
    COSTED_ROWS_CTE
    + """
SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
       Model_Code, production_cost, profit
FROM costed
"""
)

#: The costing job's rows written to two destinations and read back, tagged 0 and 1.
MULTI_SINK_SQL = (
    COSTED_ROWS_CTE
    + """
SELECT d.dest, VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
       Model_Code, production_cost, profit
FROM costed, (SELECT 0 AS dest UNION ALL SELECT 1) d
"""
)

#: The costing job's rows, each twice: what a table holds after the result file is appended twice.
TABLE_LOAD_TWICE_SQL = (
    COSTED_ROWS_CTE
    + """
SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At,
       Model_Code, production_cost, profit
FROM costed, range(2)
"""
)
