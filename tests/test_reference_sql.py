"""Every job with reference SQL returns what the SQL returns, on the small tables and on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from shipwise.plans import batch
from shipwise.plans import batch_sql as q
from shipwise.plans import routes
from shipwise.plans import models
from tests.compare import assert_same

CASES = [
    (batch.current_order_lines, q.CURRENT_ORDER_LINES_SQL, ["row_id"]),
    (batch.duplicate_line_report, q.DUPLICATE_LINES_SQL, ["row_id"]),
    (batch.enrich_order_lines, q.ENRICHED_ORDER_LINES_SQL, ["row_id"]),
    (batch.unmatched_order_lines, q.UNMATCHED_ORDER_LINES_SQL, ["row_id"]),
    (batch.assignment_check, q.PRODUCT_ASSIGNMENT_CHECK_SQL, ["product_name"]),
    (batch.key_mismatch_report, q.KEY_MISMATCH_SQL, ["key_name", "value"]),
    (batch.table_shape, q.TABLE_SHAPE_SQL, []),
    (batch.profile_order_lines, q.COLUMN_PROFILE_SQL, ["column_name"]),
    (batch.describe_numeric, q.NUMERIC_SUMMARY_SQL, ["column_name"]),
    (batch.describe_categorical, q.TEXT_SUMMARY_SQL, ["column_name"]),
    (batch.preview_head, q.PREVIEW_HEAD_SQL, ["position"]),
    (batch.preview_tail, q.PREVIEW_TAIL_SQL, ["position"]),
    (batch.filter_options, q.FILTER_CHOICES_SQL, ["column_name", "value"]),
    (batch.filter_lines, q.FILTERED_LINES_SQL, ["row_id"]),
    (batch.filtered_kpis, q.FILTERED_TOTALS_SQL, []),
    (batch.overview_kpis, q.HEADLINE_FIGURES_SQL, []),
    (batch.orders_by_facility, q.LINES_PER_FACTORY_SQL, ["factory"]),
    (batch.lead_time_by_region, q.LEAD_TIME_BOX_SQL, ["region"]),
    (batch.proxy_noise_check, q.PROXY_NOISE_SQL, ["ship_mode"]),
    (batch.ship_date_offset_audit, q.SHIP_DATE_OFFSETS_SQL, ["order_year"]),
    (batch.factory_map_points, q.FACTORY_POINTS_SQL, ["name"]),
    (batch.destination_factory_distances, q.FACTORY_DESTINATION_KM_SQL, ["factory", "destination"]),
    (batch.formula_candidate_lines, q.FORMULA_CANDIDATES_SQL, ["row_id", "factory"]),
    (batch.formula_scenarios, q.FORMULA_SCENARIO_TABLE_SQL, ["product_name", "factory"]),
    (batch.compare_facilities, q.FACTORY_COMPARISON_SQL, ["factory"]),
    (batch.scenario_scores, q.SCENARIO_SCORES_SQL, ["product_name", "factory"]),
    (batch.formula_recommendations, q.FORMULA_RECOMMENDATIONS_SQL, ["product_name"]),
    (batch.recommendation_moves, q.MOVES_SQL, ["product_name"]),
    (batch.what_if, q.WHAT_IF_SQL, ["scenario"]),
    (batch.reassignment_risk, q.RISK_CLASSES_SQL, ["product_name"]),
    (batch.recommendation_summary, q.RECOMMENDATION_HEADLINE_SQL, []),
    (batch.priority_weight_sweep, q.WEIGHT_SWEEP_SQL, ["w", "product_name"]),
    (batch.risk_threshold_sweep, q.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (batch.recommendation_flip_points, q.FLIP_POINTS_SQL, ["product_name", "w"]),
    (batch.recommendation_backtest, q.BACKTEST_SQL, ["decision_year", "product_name"]),
    (routes.route_profile, q.ROUTE_PROFILE_SQL, ["region", "factory"]),
    (models.holdout_split, q.HOLDOUT_SPLIT_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_tables, odd_tables, job, sql, keys, which):
    tables = small_tables if which == "small" else odd_tables
    assert_same(job(spark, tables), tables, sql, keys)
