"""Approximate summaries, sampling and fitted estimates over the costed sales lines.

Approximate aggregates use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), so partial sketches are
combined map-side like any sum.  The sample is a hash of each line's
content and a seed, so it does not depend on partitioning and is the same
on every run.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from datetime import datetime, timezone
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions.numeric import FALLBACK_RATIO, missing_to_null
from optcost.operators.costing import EXACT_COST
from optcost.operators.joins import broadcast_if_small
from optcost.operators.lookup import vehicle_line_join
from optcost.operators.models import HierarchicalCostModel, fit_cost_ratio, kmeans_1d, quantile_positions
from optcost.plans.costing_job import COSTED_ROWS_CTE, costed_rows
from optcost.session import shared_folder, stage
from optcost.sources import tables

log = logging.getLogger(__name__)


def approx_distinct_vins_by_model(costed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per model code: exact line count and an estimate of distinct vehicles (HyperLogLog++)."""
    return costed.groupBy(S.MODEL_CODE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(S.VIN, rsd).cast("double").alias("vins_est"),
    )


def run_approx_distinct_vins_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_vins_by_model(costed_rows(spark, tables_dir))


def approx_profit_quantiles(costed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per option code: line count and approximate median and 90th percentile of line profit."""
    agg = costed.groupBy(S.OPTIONS_CODE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(S.PROFIT, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(S.OPTIONS_CODE, "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def run_approx_profit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_profit_quantiles(costed_rows(spark, tables_dir))


def heavy_hitter_options(costed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Option codes holding at least ``threshold`` of the costed lines, with their share.

    Counts are exact: a grouped count combines map-side, and the grand total is
    one sum over the staged counts rather than a second pass over the lines.
    """
    per_option = stage(costed.groupBy(S.OPTIONS_CODE).agg(F.count(F.lit(1)).alias("_n")), "option-counts")
    total = per_option.agg(F.sum("_n")).first()[0]
    shares = per_option.select(S.OPTIONS_CODE, (F.col("_n") / F.lit(total).cast("long")).alias("share_est"))
    return shares.filter(F.col(S.OPTIONS_CODE).isNotNull() & (F.col("share_est") >= threshold))


def run_heavy_hitter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_options(costed_rows(spark, tables_dir))


HEAVY_HITTER_OPTIONS_SQL = COSTED_ROWS_CTE + """
SELECT Options_Code, count(*) / (SELECT count(*) FROM costed) AS share_est
FROM costed WHERE Options_Code IS NOT NULL GROUP BY Options_Code
HAVING count(*) / (SELECT count(*) FROM costed) >= 0.01"""


#: Steps of a row's draw, from 0 to 1, at which a stratum's sample can end.
DRAWS = 1_000_000


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, so that every stratum's share is near it, reproducibly.

    The draw is a 64-bit hash of the seed and the row's values, so the same
    seed and rows give the same sample whatever the partitioning.  Where
    chance would leave a stratum of n rows more than three standard
    deviations and one row off ``fraction * n``, its limit is moved to the
    nearest draw within them.
    """
    draw = F.floor(F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 52)) * (DRAWS / (1 << 52))).cast("int")
    limit = int(fraction * DRAWS)
    drawn = df.withColumn("_draw", draw)
    # Draws well above the limit only count towards a stratum's size.
    counts = drawn.groupBy(stratum, F.least("_draw", F.lit(min(2 * limit, DRAWS))).alias("_draw")).agg(F.count("*").alias("n"))
    rows = Window.partitionBy(stratum)
    size = F.sum("n").over(rows)
    spread = 3 * F.sqrt(size * fraction * (1 - fraction)) + 1
    sums = counts.select(stratum, "_draw", F.sum("n").over(rows.orderBy("_draw")).alias("kept"), (size * fraction).alias("aim"), spread.alias("spread"))
    end, low = F.col("_draw") + 1, F.col("aim") - F.col("spread")
    highest = F.max(F.when(F.col("kept") <= F.col("aim") + F.col("spread"), end))
    lowest = F.min(F.when((low > 0) & (F.col("kept") >= low), end))
    within = F.greatest(F.least(F.lit(limit), F.coalesce(highest, F.lit(0))), lowest)
    ends = sums.groupBy(F.col(stratum).alias("_stratum")).agg(within.alias("_end"))
    joined = drawn.join(broadcast_if_small(ends), F.col(stratum).eqNullSafe(F.col("_stratum")))
    return joined.where(F.col("_draw") < F.col("_end")).select(*df.columns)


def run_stratified_sample_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_sample(costed_rows(spark, tables_dir), S.MODEL_CODE)


def cost_ratio_by_option(costed: DataFrame, fallback_ratio: float = FALLBACK_RATIO) -> DataFrame:
    """Per option code, over exactly costed lines: lines, fitted cost-to-price ratio, error of the flat share."""
    exact = costed.filter(missing_to_null(EXACT_COST).isNotNull() & F.col(S.OPTIONS_CODE).isNotNull())
    return fit_cost_ratio(exact, [S.OPTIONS_CODE], S.PRODUCTION_COST, S.SALES_PRICE, fallback_ratio)


def run_cost_ratio_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_ratio_by_option(costed_rows(spark, tables_dir, keep_lookup=True))


COST_RATIO_BY_OPTION_SQL = COSTED_ROWS_CTE + """
SELECT Options_Code, count(*) AS lines, sum(production_cost) / sum(Sales_Price) AS ratio,
       sum(abs(CAST(0.45 AS DOUBLE) * Sales_Price - production_cost)) / nullif(sum(production_cost), 0) AS fallback_error
FROM costed WHERE exact_cost IS NOT NULL AND NOT isnan(exact_cost) AND Options_Code IS NOT NULL
GROUP BY Options_Code"""


def option_price_segments(costed: DataFrame, k: int = 4) -> DataFrame:
    """Segment option codes by one-dimensional k-means on the log of their mean price.

    Initial centres are the points at the middles of k equal slices of the
    sorted points; segments are numbered by ascending final centre.
    """
    means = costed.filter(F.col(S.OPTIONS_CODE).isNotNull()).groupBy(S.OPTIONS_CODE).agg(F.log(F.avg(S.SALES_PRICE)).alias("x"))
    points = stage(means, "option-prices")
    n = points.count()
    if n == 0:
        return points.select(S.OPTIONS_CODE, "x", F.lit(0).alias("segment"), F.lit(0.0).alias("centre"))
    positions = quantile_positions(n, k)
    initial = _values_at(points, "x", positions)
    centres, assigned = kmeans_1d(points, "x", initial)
    rank = sorted(range(k), key=lambda i: (centres[i], i))
    segment_of = {c: s for s, c in enumerate(rank)}
    seg = F.lit(0)
    cen = F.lit(centres[0])
    for c in range(k):
        seg = F.when(F.col("cluster") == c, F.lit(segment_of[c])).otherwise(seg)
        cen = F.when(F.col("cluster") == c, F.lit(float(centres[c]))).otherwise(cen)
    return assigned.select(S.OPTIONS_CODE, "x", seg.cast("int").alias("segment"), cen.alias("centre"))


def _values_at(points: DataFrame, col: str, positions: list[int]) -> list[float]:
    """Values at 1-based positions of the ascending order of ``col``.

    The points are sorted across partitions; the row count of each partition
    tells which one holds a position, and at which place.
    """
    placed = stage(
        points.repartitionByRange(col, S.OPTIONS_CODE)
        .sortWithinPartitions(col, S.OPTIONS_CODE)
        .select(col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")),
        "sorted-points",
    )
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first")).orderBy("_part").collect()
    ends = list(accumulate(r["n"] for r in parts))
    ids = []
    for position in positions:
        part = bisect_left(ends, position)
        ids.append(parts[part]["first"] + position - 1 - (ends[part] - parts[part]["n"]))
    by_id = {r["_id"]: float(r[col]) for r in placed.filter(F.col("_id").isin(ids)).select("_id", col).collect()}
    return [by_id[i] for i in ids]


def run_option_price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return option_price_segments(costed_rows(spark, tables_dir))



#: Sales at or after this instant (and sales without a time) are held out of training.
HOLD_OUT_FROM = datetime(2026, 5, 1, tzinfo=timezone.utc)

#: Keys the cost model backs off through, from the most specific.
COST_MODEL_LEVELS = [[S.OPTIONS_CODE, S.MODEL_CODE], [S.OPTIONS_CODE, S.PLATFORM], [S.OPTIONS_CODE]]


def held_out(col: str = S.SOLD_AT, start: datetime = HOLD_OUT_FROM) -> F.Column:
    """True for rows outside the training period: sold at or after ``start``, or without a time."""
    return F.col(col).isNull() | (F.col(col) >= F.lit(start))


def learned_cost_estimate(costed: DataFrame, lines: DataFrame, start: datetime = HOLD_OUT_FROM) -> tuple[DataFrame, DataFrame]:
    """Learn material cost from exactly costed lines sold before ``start``; predict it for every line.

    ``costed`` carries the lookup columns (``enrich_sales(..., keep_lookup=True)``).
    Returns the predictions (sales columns and ``predicted_cost``, never null,
    never negative) and a one-row table of held-out mean absolute errors:
    ``model_mae`` for the predictions and ``flat_mae`` for the flat price share.
    """
    lined = stage(vehicle_line_join(costed, lines).withColumn("_label", missing_to_null(EXACT_COST)), "cost-model-rows")
    train = lined.filter(F.col("_label").isNotNull() & ~held_out(S.SOLD_AT, start))
    model = HierarchicalCostModel.fit(train, COST_MODEL_LEVELS, "_label", S.SALES_PRICE)
    scored = model.predict(lined, S.SALES_PRICE, "predicted_cost")
    test = scored.filter(F.col("_label").isNotNull() & held_out(S.SOLD_AT, start))
    errors = test.agg(
        F.avg(F.abs(F.col("predicted_cost") - F.col("_label"))).alias("model_mae"),
        F.avg(F.abs(F.col(S.SALES_PRICE) * F.lit(FALLBACK_RATIO) - F.col("_label"))).alias("flat_mae"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
    sales_cols = [c for c in S.SALES_COLUMNS if c in costed.columns]
    return scored.select(*sales_cols, "predicted_cost"), errors


def run_learned_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, errors = learned_cost_estimate(
        costed_rows(spark, tables_dir, keep_lookup=True), tables.vehicle_lines(spark, tables_dir)
    )
    report = f"{shared_folder(spark, 'cost-estimate')}/held-out-errors"
    errors.coalesce(1).write.json(report)
    log.warning("learned cost estimate: held-out errors in %s", report)
    return predictions
