"""Each costing operator, run over the stored tables, equals its reference SQL."""

import pytest

from optcost.plans import operator_runs as R
from tests.helpers import assert_matches_sql

CASES = [
    (R.run_clean_vin, R.CLEAN_VIN_SQL),
    (R.run_normalize_id, R.NORMALIZE_ID_SQL),
    (R.run_model_code_match, R.MODEL_CODE_MATCH_SQL),
    (R.run_extract_model_code, R.EXTRACT_MODEL_CODE_SQL),
    (R.run_filter_valid_ids, R.FILTER_VALID_IDS_SQL),
    (R.run_filter_positive_price, R.FILTER_POSITIVE_PRICE_SQL),
    (R.run_drop_null_price, R.DROP_NULL_PRICE_SQL),
    (R.run_select_lookup_columns, R.SELECT_LOOKUP_COLUMNS_SQL),
    (R.run_dedup_keep_first, R.DEDUP_KEEP_FIRST_SQL),
    (R.run_dedup_rows, R.DEDUP_ROWS_SQL),
    (R.run_has_duplicates, R.HAS_DUPLICATES_SQL),
    (R.run_duplicate_count, R.DUPLICATE_COUNT_SQL),
    (R.run_empty_guard, R.EMPTY_GUARD_SQL),
    (R.run_cost_lookup_join, R.COST_LOOKUP_JOIN_SQL),
    (R.run_group_average_join, R.GROUP_AVERAGE_JOIN_SQL),
    (R.run_avg_material_cost, R.AVG_MATERIAL_COST_SQL),
    (R.run_avg_cost_after_keep_first, R.AVG_COST_AFTER_KEEP_FIRST_SQL),
    (R.run_drop_helper_columns, R.DROP_HELPER_COLUMNS_SQL),
    (R.run_cost_fallback, R.COST_FALLBACK_SQL),
    (R.run_zero_cost_override, R.ZERO_COST_OVERRIDE_SQL),
    (R.run_row_profit, R.ROW_PROFIT_SQL),
    (R.run_cost_cascade, R.COST_CASCADE_SQL),
    (R.run_enrich_sales, R.ENRICH_SALES_SQL),
    (R.run_enrich_sales_cascade, R.ENRICH_SALES_CASCADE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_operator_matches_sql(spark, run, sql, scale):
    from tests.helpers import data_dir

    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), sql, folder)
