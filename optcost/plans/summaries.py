"""Profit over time: a stored daily summary kept current by monthly drops, and what changed from one half-year to the next."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.time import utc_date
from optcost.plans.catalog_runs import LANDED_IN, merge_into_table
from optcost.plans.costing_job import COSTED_ROWS_CTE, costed_rows
from optcost.session import shared_folder, stage, unique_table_name
from optcost.sources.catalog_tables import create_table, replace_partitions

SALE_DATE = "sale_date"


def daily_totals(costed: DataFrame) -> DataFrame:
    """Lines, revenue, cost and profit per UTC day of sale and month of landing (``landed_in``)."""
    return costed.groupBy(utc_date(S.SOLD_AT).alias(SALE_DATE), F.date_format(S.LOADED_AT, "yyyy-MM").alias(LANDED_IN)).agg(
        F.count("*").alias("lines"), F.sum(S.SALES_PRICE).alias("revenue"), F.sum(S.PRODUCTION_COST).alias("cost"), F.sum(S.PROFIT).alias("profit")
    )


def apply_drop(spark: SparkSession, drop: DataFrame, parts: str, summary: str, root: str) -> None:
    """Bring the stored summary up to one month's drop of costed sales.

    Table ``parts`` keeps the totals of every day by drop; a drop replaces its
    own.  The days that it has sales of are then summed anew from ``parts``
    and merged into table ``summary``.  So a drop costs what it holds, sales
    already counted are never read again, and applying it twice changes
    nothing.
    """
    totals = stage(daily_totals(drop), "drop-totals")
    if spark.catalog.tableExists(parts):
        replace_partitions(totals.coalesce(1), parts)
    else:
        create_table(totals.coalesce(1), parts, root, [LANDED_IN])
    touched = F.broadcast(totals.select(F.col(SALE_DATE).alias("_day")).distinct())  # a month's drop has few days
    days = spark.table(parts).join(touched, F.col(SALE_DATE).eqNullSafe(F.col("_day"))).groupBy(SALE_DATE).agg(
        *[F.sum(c).alias(c) for c in ("lines", "revenue", "cost", "profit")],
        F.min(LANDED_IN).alias("first_drop"), F.max(LANDED_IN).alias("last_drop"), F.min_by("profit", LANDED_IN).alias("_first_profit"),
    )
    late = F.when(F.col("first_drop") == F.col("last_drop"), 0.0).otherwise(F.col("profit") - F.col("_first_profit"))
    merge_into_table(spark, summary, root, days.withColumn("late_profit", late).drop("_first_profit"), [SALE_DATE], SALE_DATE)


def run_profit_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales applied to a summary month by month, in the order they landed."""
    costed = stage(costed_rows(spark, tables_dir), "landed-sales")
    month = F.date_format(S.LOADED_AT, "yyyy-MM")
    parts, summary = unique_table_name("daily_parts"), unique_table_name("daily_summary")
    root = shared_folder(spark, summary)
    for r in costed.select(month.alias("month")).distinct().sort("month").collect():
        apply_drop(spark, costed.where(month == r["month"]), parts, summary, root)
    return spark.table(summary).drop(LANDED_IN)


PROFIT_SUMMARY_REFRESH_SQL = COSTED_ROWS_CTE + """,
landed AS (SELECT *, CAST(Sold_At AS DATE) AS day, strftime(Loaded_At, '%Y-%m') AS month FROM costed),
firsts AS (SELECT day, min(month) AS first, max(month) AS last FROM landed GROUP BY day)
SELECT l.day AS sale_date, count(*) AS lines, sum(Sales_Price) AS revenue, sum(production_cost) AS cost, sum(profit) AS profit,
       first AS first_drop, last AS last_drop, coalesce(sum(profit) FILTER (month > first), 0) AS late_profit
FROM landed l JOIN firsts f ON l.day IS NOT DISTINCT FROM f.day GROUP BY l.day, first, last"""


#: Effects smaller than this are rounding.
LEAST_EFFECT = 0.001
FIRST_YEAR = 2025


def profit_change_bridge(costed: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    """Why each model's profit changed from the first half of ``year`` to that of the next.

    Per option sold in both: the effect of volume (at the old unit profit), of
    prices and of costs (at the new volume).  Options sold in one of them only
    count with their whole profit.  The five effects add up to the change.
    """

    def half(y: int) -> F.Column:
        return (F.col(S.SOLD_AT) >= F.lit(datetime(y, 1, 1, tzinfo=timezone.utc))) & (F.col(S.SOLD_AT) < F.lit(datetime(y, 7, 1, tzinfo=timezone.utc)))

    sums = []
    for i in (0, 1):
        sold = half(year + i)
        sums += [F.count_if(sold).alias(f"q{i}"), *[F.sum(F.when(sold, F.col(c))).alias(f"{n}{i}") for n, c in (("p", S.SALES_PRICE), ("c", S.PRODUCTION_COST))]]
    pairs = costed.where(half(year) | half(year + 1)).groupBy(S.OPTIONS_CODE, S.MODEL_CODE).agg(*sums)
    q0, q1, p0, p1, c0, c1 = (F.col(n) for n in ("q0", "q1", "p0", "p1", "c0", "c1"))
    both, before, after = (q0 > 0) & (q1 > 0), F.coalesce(p0 - c0, F.lit(0.0)), F.coalesce(p1 - c1, F.lit(0.0))
    effects = {
        "profit_before": before,
        "profit_after": after,
        "volume_effect": F.when(both, (q1 - q0) * (p0 - c0) / F.nullif(q0, F.lit(0))),
        "price_effect": F.when(both, p1 - q1 * p0 / F.nullif(q0, F.lit(0))),
        "cost_effect": F.when(both, q1 * c0 / F.nullif(q0, F.lit(0)) - c1),
        "new_options": F.when(q0 == 0, after),
        "dropped_options": F.when(q1 == 0, -before),
    }
    summed = {name: F.coalesce(F.sum(value), F.lit(0.0)) for name, value in effects.items()}
    return pairs.groupBy(S.MODEL_CODE).agg(*[F.when(F.abs(v) < LEAST_EFFECT, 0.0).otherwise(v).alias(n) for n, v in summed.items()])


def run_profit_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change in profit of the stored sales, model by model."""
    return profit_change_bridge(costed_rows(spark, tables_dir))


PROFIT_CHANGE_BRIDGE_SQL = COSTED_ROWS_CTE + f""",
halves AS (SELECT *, year(Sold_At) - {FIRST_YEAR} AS half FROM costed WHERE year(Sold_At) IN ({FIRST_YEAR}, {FIRST_YEAR + 1}) AND month(Sold_At) <= 6),
means AS (
  SELECT Options_Code AS o, Model_Code AS m, half, count(*) AS q, avg(Sales_Price) AS p, avg(production_cost) AS c, sum(profit) AS profit
  FROM halves GROUP BY ALL
),
pairs AS (
  SELECT coalesce(a.m, b.m) AS m, coalesce(a.profit, 0) AS f0, coalesce(b.profit, 0) AS f1,
         (b.q - a.q) * (a.p - a.c) AS v, b.q * (b.p - a.p) AS p, b.q * (a.c - b.c) AS c,
         CASE WHEN a.q IS NULL THEN b.profit END AS n, CASE WHEN b.q IS NULL THEN -a.profit END AS d
  FROM (FROM means WHERE half = 0) a FULL JOIN (FROM means WHERE half = 1) b
    ON a.o IS NOT DISTINCT FROM b.o AND a.m IS NOT DISTINCT FROM b.m
),
summed AS (SELECT m, sum(f0) AS f0, sum(f1) AS f1, sum(v) AS v, sum(p) AS p, sum(c) AS c, sum(n) AS n, sum(d) AS d FROM pairs GROUP BY m)
SELECT m AS Model_Code, {", ".join(f"CASE WHEN abs({c}) >= {LEAST_EFFECT} THEN {c} ELSE 0 END" for c in ("f0", "f1", "v", "p", "c", "n", "d"))}
FROM summed"""
