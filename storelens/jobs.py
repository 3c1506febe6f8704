"""Registry of every job by name, and a runner that parses text parameters.

Each job takes ``(spark, base_dir, **params)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import (admin, ads, baskets, catalog, channel, customers, forecast, growth, leads, live, loads,
                             orders, purchases, refresh, sessions, traffic, watch)

JOBS = {
    "channel_performance": channel.channel_performance_job,
    "channel_summary": channel.channel_summary_job,
    "attribution_model_comparison": channel.attribution_model_comparison_job,
    "coupon_performance": channel.coupon_performance_job,
    "traffic_detail": traffic.traffic_detail_job,
    "traffic_summary": traffic.traffic_summary_job,
    "traffic_detail_stacked": traffic.traffic_detail_stacked_job,
    "top_landing_pages": traffic.top_landing_pages_job,
    "daily_funnel": traffic.daily_funnel_job,
    "funnel_summary": traffic.funnel_summary_job,
    "ad_daily_current": ads.ad_daily_current_job,
    "campaign_results": ads.campaign_results_job,
    "campaign_summary": ads.campaign_summary_job,
    "creative_results": ads.creative_results_job,
    "creative_summary": ads.creative_summary_job,
    "campaign_attribution_gap": ads.campaign_attribution_gap_job,
    "spend_reconciliation": ads.spend_reconciliation_job,
    "top_creatives_by_roas": ads.top_creatives_by_roas_job,
    "orders_current": orders.orders_current_job,
    "attributed_orders": orders.attributed_orders_job,
    "orders_summary": orders.orders_summary_job,
    "revenue_today": orders.revenue_today_job,
    "orders_by_sales_channel": orders.orders_by_sales_channel_job,
    "recent_purchases": purchases.recent_purchases_job,
    "recent_purchases_summary": purchases.recent_purchases_summary_job,
    "daily_revenue": purchases.daily_revenue_job,
    "top_products": purchases.top_products_job,
    "item_weekly_trend": purchases.item_weekly_trend_job,
    "product_trend": purchases.product_trend_job,
    "product_trend_summary": purchases.product_trend_summary_job,
    "item_scores_report": catalog.item_scores_report_job,
    "item_score_summary": catalog.item_score_summary_job,
    "item_size_score_weekly": catalog.item_size_score_weekly_job,
    "shipping_quotes": catalog.shipping_quotes_job,
    "shipping_summary": catalog.shipping_summary_job,
    "freight_failure_by_region": catalog.freight_failure_by_region_job,
    "experiment_results": catalog.experiment_results_job,
    "experiment_variant_totals": catalog.experiment_variant_totals_job,
    "experiment_rolling_reach": catalog.experiment_rolling_reach_job,
    "lead_orders_report": leads.lead_orders_report_job,
    "lead_orders_near": leads.lead_orders_near_job,
    "lead_summary": leads.lead_summary_job,
    "non_buyer_emails": leads.non_buyer_emails_job,
    "lead_source_conversion": leads.lead_source_conversion_job,
    "lead_time_to_purchase_quantiles": leads.lead_time_to_purchase_quantiles_job,
    "lead_identity_clusters": leads.lead_identity_clusters_job,
    "entitled_tenants": admin.entitled_tenants_job,
    "user_channel_performance": admin.user_channel_performance_job,
    "goals_with_defaults": admin.goals_with_defaults_job,
    "goals_upsert": admin.goals_upsert_job,
    "goals_delete": admin.goals_delete_job,
    "categories_insert": admin.categories_insert_job,
    "categories_delete": admin.categories_delete_job,
    "category_list": admin.category_list_job,
    "admin_requests_validate": admin.admin_requests_validate_job,
    "goal_attainment": admin.goal_attainment_job,
    "traffic_category_assign": admin.traffic_category_assign_job,
    "session_summary": sessions.session_summary_job,
    "order_touch_attribution": sessions.order_touch_attribution_job,
    "transaction_sequence": sessions.transaction_sequence_job,
    "approx_daily_visitors": sessions.approx_daily_visitors_job,
    "approx_campaign_reach": sessions.approx_campaign_reach_job,
    "revenue_forecast": forecast.revenue_forecast_job,
    "lead_purchase_propensity": forecast.lead_purchase_propensity_job,
    "ingest_site_events": loads.ingest_site_events_job,
    "purchase_items_append": loads.purchase_items_append_job,
    "tenant_export": loads.tenant_export_job,
    "table_row_counts": loads.table_row_counts_job,
    "report_materialize": refresh.report_materialize_job,
    "daily_report_refresh": refresh.daily_report_refresh_job,
    "channel_performance_current": refresh.channel_performance_current_job,
    "stream_purchases": live.stream_purchases_job,
    "stream_daily_revenue": live.stream_daily_revenue_job,
    "stream_hourly_category_sales": live.stream_hourly_category_sales_job,
    "goal_pacing": forecast.goal_pacing_job,
    "touch_category_performance": orders.touch_category_performance_job,
    "creative_fatigue": ads.creative_fatigue_job,
    "lead_followup_queue": forecast.lead_followup_queue_job,
    "cohort_retention": sessions.cohort_retention_job,
    "channel_mix_shift": channel.channel_mix_shift_job,
    "refund_rate_by_channel": orders.refund_rate_by_channel_job,
    "new_vs_returning_revenue": channel.new_vs_returning_revenue_job,
    "cart_abandonment": sessions.cart_abandonment_job,
    "lead_order_pairs": sessions.lead_order_pairs_job,
    "checkout_drop_off": sessions.checkout_drop_off_job,
    "coupon_uplift": channel.coupon_uplift_job,
    "hourly_conversion_profile": traffic.hourly_conversion_profile_job,
    "landing_page_conversion": sessions.landing_page_conversion_job,
    "source_medium_trend": growth.source_medium_trend_job,
    "customer_segments": customers.customer_segments_job,
    "ad_click_conversions": customers.ad_click_conversions_job,
    "conversion_paths": customers.conversion_paths_job,
    "daily_metric_anomalies": watch.daily_metric_anomalies_job,
    "store_benchmarks": watch.store_benchmarks_job,
    "experiment_validity": watch.experiment_validity_job,
    "traffic_name_map": watch.traffic_name_map_job,
    "acquisition_payback": growth.acquisition_payback_job,
    "data_driven_attribution": growth.data_driven_attribution_job,
    "budget_allocation": growth.budget_allocation_job,
    "product_cart_abandonment": baskets.product_cart_abandonment_job,
    "items_bought_together": baskets.items_bought_together_job,
    "order_reconciliation": baskets.order_reconciliation_job,
    "experiment_significance": catalog.experiment_significance_job,
    "late_event_restatement": loads.late_event_restatement_job,
    "stream_cart_recovery": live.stream_cart_recovery_job,
}


def _parse(value: str):
    """Text parameter to int, float, ISO date/instant or text."""
    for cast in (int, float):
        try:
            return cast(value)
        except ValueError:
            pass
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        pass
    try:
        parsed = dt.datetime.fromisoformat(value)
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return value


def run_job(spark: SparkSession, name: str, base_dir: str, params: dict[str, str] | None = None) -> DataFrame:
    """Run job ``name`` over ``base_dir`` with text parameters (checked
    against the job's signature)."""
    fn = JOBS[name]
    accepted = set(inspect.signature(fn).parameters) - {"spark", "base_dir"}
    params = params or {}
    unknown = set(params) - accepted
    if unknown:
        raise ValueError(f"{name} does not take {sorted(unknown)}; it takes {sorted(accepted)}")
    return fn(spark, base_dir, **{k: _parse(v) for k, v in params.items()})
