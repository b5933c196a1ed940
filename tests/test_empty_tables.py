"""Tests that jobs succeed on empty source tables, returning no rows or a report's fixed rows."""

import pytest

from gondola.cli import JOBS

EMPTY_INPUT_ROW_COUNTS = {
    "approx_numeric_quartiles": 39,
    "backtest_recapture_scenarios": 3,
    "build_warehouse": 28,
    "daily_alerts": 0,
    "exploration_report": 9,
    "feature_validation_report": 1,
    "inventory_reconciliation": 0,
    "iqr_outliers": 3,
    "merge_sales_corrections": 0,
    "merge_stockout_updates": 0,
    "naive_forecast_errors": 3,
    "refresh_sales_performance": 0,
    "refresh_stockout_labels": 0,
    "reorder_proposals": 0,
    "sample_lead_time_pairs": 0,
    "sample_sales": 0,
    "shortfall_revalidation": 2,
    "stockout_alert_replay": 0,
    "stockout_feature_drift": 0,
    "stockout_logistic_fit": 0,
    "stockout_scaled_features": 0,
    "supply_rule_metrics": 4,
    "warehouse_tests": 18,
}


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_job_handles_empty_tables(spark, empty_dir, name, rows):
    assert len(JOBS[name](spark, empty_dir).collect()) == rows
