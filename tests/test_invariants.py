"""Plan-level properties: no Python in the plans, results independent of partitioning, row counts kept."""

import pytest

from optcost.operators import cleaning, costing, lookup
from optcost.plans import operator_runs, quality, reports
from optcost.sources import tables
from tests.helpers import assert_same_rows, data_dir, spark_rows

RUNS = [
    operator_runs.run_enrich_sales,
    operator_runs.run_cost_cascade,
    reports.run_profit_by_option,
    reports.run_top_options_by_profit,
    quality.run_stage_row_counts,
    quality.run_vin_normalization_collisions,
]


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__ for r in RUNS])
def test_plans_run_on_the_jvm_only(spark, run, capsys):
    run(spark, data_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_costing_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    sales, costs = tables.sales(spark, folder), tables.costs(spark, folder)
    one = costing.costed_sales(sales.coalesce(1), costs.coalesce(1))
    many = costing.costed_sales(sales.repartition(7), costs.repartition(5))
    assert_same_rows(spark_rows(one), spark_rows(many))


def test_lookups_keep_the_row_count(spark):
    folder = data_dir("odd")
    sales, costs = tables.sales(spark, folder), tables.costs(spark, folder)
    n = sales.count()
    coded = cleaning.extract_model_code(sales)
    assert lookup.cost_lookup_join(coded, costs).count() == n
    assert lookup.group_average_join(sales, costs).count() == n
    assert costing.cost_cascade(sales, costs).count() == n
