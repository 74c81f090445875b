"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from demandflow.plans import calendars, demand, insights, items, outputs, planning, quality, rollup
from demandflow.streaming import demand as demand_streams
from demandflow.streaming import validation as validation_streams

JOBS = {
    "demand_matrix": demand.demand_matrix,
    "demand_matrix_half_open": demand.demand_matrix_half_open,
    "default_network_report": demand.default_network_report,
    "csv_report_text": demand.csv_report_text,
    "forecast_pounds": demand.forecast_pounds,
    "horizon_forecasts": demand.horizon_forecasts,
    "forecast_periods": demand.forecast_periods,
    "network_labels": demand.network_labels,
    "network_items": demand.network_items,
    "multi_network_items": demand.multi_network_items,
    "network_period_demand": demand.network_period_demand,
    "network_demand_totals": demand.network_demand_totals,
    "network_sizes": demand.network_sizes,
    "top_skus_by_network": demand.top_skus_by_network,
    "sku_horizon_totals": demand.sku_horizon_totals,
    "period_demand": demand.period_demand,
    "period_totals_merge": demand.period_totals_merge,
    "boundary_overlap_demand": demand.boundary_overlap_demand,
    "calendar_periods": calendars.calendar_periods,
    "custom_calendar_demand": calendars.custom_calendar_demand,
    "monthly_rollup": rollup.monthly_rollup,
    "network_monthly_rollup": rollup.network_monthly_rollup,
    "monthly_demand_totals": rollup.monthly_demand_totals,
    "forecast_refresh_diff": rollup.forecast_refresh_diff,
    "forecast_source_comparison": rollup.forecast_source_comparison,
    "monthly_active_skus_approx": rollup.monthly_active_skus_approx,
    "item_scan": items.item_scan,
    "target_key_scan": items.target_key_scan,
    "item_rows_conformed": items.item_rows_conformed,
    "new_item_candidates": items.new_item_candidates,
    "changed_items": items.changed_items,
    "removed_items": items.removed_items,
    "duplicate_item_keys": items.duplicate_item_keys,
    "items_without_forecast": items.items_without_forecast,
    "catalog_rank": items.catalog_rank,
    "catalog_new_items": items.catalog_new_items,
    "orphan_forecasts": quality.orphan_forecasts,
    "item_quality_report": quality.item_quality_report,
    "forecast_quality_report": quality.forecast_quality_report,
    "forecast_bucket_versions": quality.forecast_bucket_versions,
    "forecast_validation": outputs.forecast_validation,
    "forecast_landing": outputs.forecast_landing,
    "late_forecast_impact": insights.late_forecast_impact,
    "sku_month_over_month": insights.sku_month_over_month,
    "demand_by_location": insights.demand_by_location,
    "network_month_share": insights.network_month_share,
    "item_history": items.item_history,
    "dashboard_items": items.dashboard_items,
    "forecast_accuracy": insights.forecast_accuracy,
    "time_phased_demand": insights.time_phased_demand,
    "forecast_coverage": planning.forecast_coverage,
    "forecast_waterfall": planning.forecast_waterfall,
    "baseline_forecast": planning.baseline_forecast,
    "planning_group_demand": planning.planning_group_demand,
    "weight_change_impact": planning.weight_change_impact,
    "forecast_current": outputs.forecast_current,
    "demand_matrix_stream": demand_streams.demand_matrix_stream,
    "monthly_rollup_stream": demand_streams.monthly_rollup_stream,
    "forecast_validation_stream": validation_streams.forecast_validation_stream,
}
