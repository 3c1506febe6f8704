"""Declared input schemas, one per dataset, in Spark DDL.

Reading with a declared schema means Catalyst never infers types, column
pruning reaches the Parquet scan, and a file whose column types disagree
fails the read instead of silently producing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_SUBSCRIPTION_COLUMNS = ", ".join(
    f"{prefix}{phase}_{plan}_{kind}"
    for prefix in ("", "fsm_")
    for phase, plan in (("first", "montly"), ("first", "annual"),
                        ("recurring", "montly"), ("recurring", "annual"))
    for kind in ("subscriptions BIGINT", "revenue DOUBLE")
)

_TOUCH = "traffic_category STRING, source STRING, medium STRING, campaign STRING, " \
         "content STRING, page_location STRING, page_params STRING"

DDL = {
    "site_events": (
        "event_id BIGINT, tenant STRING, event_date DATE, created_at TIMESTAMP, "
        "loaded_at TIMESTAMP, event_name STRING, user_pseudo_id STRING, ga_session_id BIGINT, "
        "traffic_category STRING, platform STRING, city STRING, region STRING, country STRING, "
        "source STRING, medium STRING, campaign STRING, content STRING, page_location STRING, "
        "discount_code STRING, transaction_id STRING, transaction_no BIGINT, status STRING, "
        "order_type STRING, value DOUBLE, total_discounts DOUBLE, shipping_value DOUBLE, "
        "clicks BIGINT"),
    "order_touches": (
        "transaction_id STRING, tenant STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
        "first_name STRING, status STRING, value DOUBLE, source_name STRING, "
        + _TOUCH + ", "
        + ", ".join("fs_" + c.strip() for c in _TOUCH.split(",")) + ", "
        + ", ".join("fsm_" + c.strip() for c in _TOUCH.split(","))),
    "purchase_items": (
        "event_timestamp TIMESTAMP, tenant STRING, loaded_at TIMESTAMP, ga_session_id BIGINT, "
        "user_pseudo_id STRING, transaction_id STRING, item_id STRING, item_category STRING, "
        "item_name STRING, quantity BIGINT, item_revenue DOUBLE, source STRING, medium STRING, "
        "campaign STRING, content STRING, term STRING, page_location STRING, "
        "traffic_category STRING"),
    "cart_items": (
        "event_id BIGINT, line_no BIGINT, tenant STRING, event_timestamp TIMESTAMP, "
        "loaded_at TIMESTAMP, user_pseudo_id STRING, ga_session_id BIGINT, item_id STRING, "
        "item_category STRING, item_name STRING, quantity BIGINT, item_price DOUBLE"),
    "lead_orders": (
        "subscribe_timestamp TIMESTAMP, name STRING, phone STRING, email STRING, "
        "fsm_source STRING, fsm_medium STRING, fsm_campaign STRING, transaction_id STRING, "
        "purchase_timestamp TIMESTAMP, value DOUBLE, source STRING, medium STRING, "
        "campaign STRING, days_between_subscribe_and_purchase BIGINT, "
        "minutes_between_subscribe_and_purchase BIGINT, tenant STRING"),
    "ad_daily": (
        "platform STRING, tenant STRING, campaign_name STRING, adset_id BIGINT, "
        "adset_name STRING, ad_id BIGINT, ad_name STRING, date DATE, loaded_at TIMESTAMP, "
        "cost DOUBLE, impressions BIGINT, clicks BIGINT, leads BIGINT, transactions BIGINT, "
        "revenue DOUBLE, pixel_transactions BIGINT, pixel_revenue DOUBLE, "
        "first_transaction BIGINT, first_revenue DOUBLE, fsm_transactions BIGINT, "
        "fsm_revenue DOUBLE, fsm_first_transaction BIGINT, fsm_first_revenue DOUBLE, "
        + _SUBSCRIPTION_COLUMNS),
    "freight_quotes": (
        "event_date DATE, tenant STRING, zipcode STRING, zipcode_region STRING, item_id STRING, "
        "item_name STRING, item_brand STRING, item_variant STRING, item_category STRING, "
        "calculations BIGINT, calculations_freight_unavailable BIGINT, transactions BIGINT, "
        "revenue DOUBLE"),
    "item_scores": (
        "event_date DATE, tenant STRING, item_id STRING, item_name STRING, elegible BIGINT, "
        "item_views BIGINT, size_score DOUBLE, promo_label DOUBLE, transactions BIGINT, "
        "purchase_revenue DOUBLE"),
    "experiment_impressions": (
        "event_date DATE, tenant STRING, experiment_id STRING, experiment_name STRING, "
        "experiment_variant STRING, category STRING, user_pseudo_id STRING, "
        "ga_session_id BIGINT, transactions BIGINT, revenue DOUBLE, add_to_cart BIGINT, "
        "begin_checkout BIGINT, add_shipping_info BIGINT, add_payment_info BIGINT"),
    "admin_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, tenant STRING, route STRING, "
        "requested_by STRING, body STRING"),
    "account_grants": "email STRING, admin BOOLEAN, access_control STRING, tablename STRING",
    "goal_docs": "username STRING, goals STRING, created_at TIMESTAMP, updated_at TIMESTAMP",
    "traffic_rules": (
        "tablename STRING, category_name STRING, description STRING, rules STRING, "
        "created_at TIMESTAMP"),
}

# Tables exported per store and counted after a load; CONFIG ones stay small.
GROWING = ("site_events", "order_touches", "purchase_items", "lead_orders", "ad_daily",
           "freight_quotes", "item_scores", "experiment_impressions")
CONFIG = ("admin_requests", "account_grants", "goal_docs", "traffic_rules")


def column_names(dataset: str) -> list[str]:
    """Column names of ``dataset`` in declared order (no session needed)."""
    return [part.split()[0] for part in DDL[dataset].split(",")]


def schema_of(dataset: str) -> StructType:
    """The declared StructType of ``dataset``."""
    return StructType.fromDDL(DDL[dataset])
