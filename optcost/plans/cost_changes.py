"""What changes in the catalog mean for sales already costed, and costs missed by a typing difference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import FALLBACK_RATIO, cost_fallback, missing_to_null
from optcost.functions.text import normalize_id
from optcost.operators.catalog import apply_revisions, starting_catalog
from optcost.operators.costing import EXACT_COST
from optcost.operators.dedup import dedup_keep_first
from optcost.operators.joins import broadcast_if_small
from optcost.plans.catalog_runs import COST_CATALOG_UPSERT_SQL, LANDED_IN, landed_in, merge_into_table
from optcost.plans.costing_job import COSTED_ROWS_CTE, WHITESPACE_SQL, costed_rows
from optcost.session import shared_folder, stage, unique_table_name
from optcost.sources import tables
from optcost.sources.catalog_tables import replace_partitions

#: Cost differences up to this are rounding, not changes.
TOLERANCE = 1e-6


def changed_costs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Catalog keys whose usable cost differs between two catalogs, with the new one (null where there is none)."""

    def usable(costs: DataFrame, out: str) -> DataFrame:
        cost = missing_to_null(S.MATERIAL_COST)
        return costs.where(cost.isNotNull()).select(F.struct(*S.COST_KEYS).alias(f"{out}_key"), cost.alias(out))

    both = usable(before, "old").join(usable(after, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    key = F.coalesce("new_key", "old_key")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key[S.OPTIONS_CODE].alias("_option"), key[S.MODEL].alias("_model"), F.col("new").alias("_cost")
    )


def restate_costs(spark: SparkSession, name: str, root: str, changed: DataFrame, ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Bring the costed sales in table ``name`` up to the ``changed`` costs; return the sales whose cost moved.

    Only sales of changed keys are costed again, and only the months in which
    costs moved are written: each row of them gets its cost in place, so the
    table is not joined with the moved sales.  Restating again finds no
    difference and writes nothing.  Result: the sales columns,
    ``Model_Code``, ``old_cost``, ``new_cost`` and ``profit_change``.
    """
    same = F.col(S.OPTIONS_CODE).eqNullSafe(F.col("_option")) & F.col(S.MODEL_CODE).eqNullSafe(F.col("_model"))
    changed = broadcast_if_small(changed.withColumn("_changed", F.lit(True)))
    new_cost = cost_fallback(F.col("_cost"), F.col(S.SALES_PRICE), ratio)
    has_moved = F.abs(new_cost - F.col(S.PRODUCTION_COST)) > TOLERANCE
    table = spark.table(name)
    moved = table.join(changed, same).where(has_moved).select(
        *S.SALES_COLUMNS, S.MODEL_CODE, F.col(S.PRODUCTION_COST).alias("old_cost"), new_cost.alias("new_cost"),
        (F.col(S.PRODUCTION_COST) - new_cost).alias("profit_change"),
    )
    moved = stage(moved, "restated-sales")
    months = [r[0] for r in moved.select(landed_in(S.LOADED_AT)).distinct().collect()]
    if months:
        restated = {S.PRODUCTION_COST: new_cost, S.PROFIT: F.col(S.SALES_PRICE) - new_cost}
        rows = table.where(F.col(LANDED_IN).isin(months)).join(changed, same, "left")
        now = [F.when(F.col("_changed") & has_moved, restated[c]).otherwise(F.col(c)).alias(c) if c in restated else c for c in table.columns]
        replace_partitions(stage(rows.select(*now), "restated-months", compression="zstd"), name)
    return moved


def run_profit_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the costed sales, apply the change log to the catalog, and restate the stored sales with it."""
    before = starting_catalog(tables.costs(spark, tables_dir))
    after = apply_revisions(before, tables.revisions(spark, tables_dir))
    name = unique_table_name("costed_sales")
    root = shared_folder(spark, name)
    merge_into_table(spark, name, root, costed_rows(spark, tables_dir), S.SALES_COLUMNS)
    return restate_costs(spark, name, root, changed_costs(before, after))


PROFIT_RESTATEMENT_SQL = COSTED_ROWS_CTE + f""",
catalog AS ({COST_CATALOG_UPSERT_SQL}),
restated AS (
  SELECT s.*, coalesce(CASE WHEN isnan(c.Material_Cost) THEN NULL ELSE c.Material_Cost END,
                       s.Sales_Price * CAST({FALLBACK_RATIO} AS DOUBLE)) AS new_cost
  FROM costed s LEFT JOIN catalog c
    ON s.Options_Code IS NOT DISTINCT FROM c.Options_Code AND s.Model_Code IS NOT DISTINCT FROM c.Model
)
SELECT VIN, Options_Code, Model_Text, Sales_Price, Dealer_Code, Market, Sold_At, Loaded_At, Model_Code,
       production_cost AS old_cost, new_cost, production_cost - new_cost AS profit_change
FROM restated WHERE abs(production_cost - new_cost) > {TOLERANCE}"""


def cost_key_repair(costed: DataFrame, costs: DataFrame) -> DataFrame:
    """Sold (option, model) pairs without a usable exact cost that have one under another spelling.

    Codes are alike when equal after id normalization (white space around
    them and case don't count); null is alike to null only.  Of several alike
    catalog rows the first in the cost file wins.  ``costed`` carries the
    lookup columns (``enrich_sales(..., keep_lookup=True)``).
    """
    missed = costed.where(missing_to_null(EXACT_COST).isNull()).groupBy(S.OPTIONS_CODE, S.MODEL_CODE)
    missed = missed.agg(F.count("*").alias("lines"), F.sum(S.PRODUCTION_COST).alias("booked_cost"))
    usable = dedup_keep_first(costs.select(S.SRC_ORDER, *S.LOOKUP_COLUMNS)).where(missing_to_null(S.MATERIAL_COST).isNotNull())
    alike = lambda option, model: F.struct(normalize_id(F.col(option)).alias("option"), normalize_id(F.col(model)).alias("model"))
    row = F.struct(F.col(S.OPTIONS_CODE).alias("catalog_option"), F.col(S.MODEL).alias("catalog_model"), S.MATERIAL_COST)
    first = usable.groupBy(alike(S.OPTIONS_CODE, S.MODEL).alias("_alike")).agg(F.min_by(row, S.SRC_ORDER).alias("_row"))
    found = missed.join(broadcast_if_small(first), alike(S.OPTIONS_CODE, S.MODEL_CODE).eqNullSafe(F.col("_alike")))
    return found.select(
        S.OPTIONS_CODE, S.MODEL_CODE, "lines", "_row.*", "booked_cost",
        (F.col("lines") * F.col(f"_row.{S.MATERIAL_COST}")).alias("repaired_cost"),
    )


def run_cost_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Costs that the stored sales missed because a code was typed differently."""
    return cost_key_repair(costed_rows(spark, tables_dir, keep_lookup=True), tables.costs(spark, tables_dir))


COST_KEY_REPAIR_SQL = COSTED_ROWS_CTE + f""",
alike AS (
  SELECT *, lower(trim(Options_Code, {WHITESPACE_SQL})) AS o, lower(trim(Model, {WHITESPACE_SQL})) AS m
  FROM (SELECT *, row_number() OVER (PARTITION BY Options_Code, Model ORDER BY src_order) AS nth FROM option_costs)
  WHERE nth = 1 AND Material_Cost IS NOT NULL AND NOT isnan(Material_Cost)
),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY o, m ORDER BY src_order) AS place FROM alike) WHERE place = 1),
missed AS (
  SELECT Options_Code, Model_Code, count(*) AS lines, sum(production_cost) AS booked_cost
  FROM costed WHERE exact_cost IS NULL OR isnan(exact_cost) GROUP BY Options_Code, Model_Code
)
SELECT s.Options_Code, s.Model_Code, s.lines, f.Options_Code AS catalog_option, f.Model AS catalog_model, f.Material_Cost,
       s.booked_cost, s.lines * f.Material_Cost AS repaired_cost
FROM missed s JOIN first f
  ON lower(trim(s.Options_Code, {WHITESPACE_SQL})) IS NOT DISTINCT FROM f.o
 AND lower(trim(s.Model_Code, {WHITESPACE_SQL})) IS NOT DISTINCT FROM f.m"""
