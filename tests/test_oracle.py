"""Each job against the DuckDB statement that states its result, on the smallest sample and on the odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

from marketlane import jobs
from marketlane.operators import analytics, baskets, bronze, gold, ledger, order_history, pricing, silver
from marketlane.plans.tested_build import TESTED_BUILD_SQL

CASES = {
    "bronze_orders": (jobs.bronze_orders, bronze.BRONZE_ORDERS_SQL),
    "bronze_order_items": (jobs.bronze_order_items, bronze.BRONZE_ORDER_ITEMS_SQL),
    "bronze_products": (jobs.bronze_products, bronze.BRONZE_PRODUCTS_SQL),
    "bronze_seller_conditions": (jobs.bronze_seller_conditions, bronze.BRONZE_SELLER_CONDITIONS_SQL),
    "bronze_ratings": (jobs.bronze_ratings, bronze.BRONZE_RATINGS_SQL),
    "bronze_users": (jobs.bronze_users, bronze.BRONZE_USERS_SQL),
    "sales_info": (jobs.sales_info, silver.SALES_INFO_SQL),
    "sales_info_usd": (jobs.sales_info_usd, silver.SALES_INFO_USD_SQL),
    "delivered_sales": (jobs.delivered_sales, silver.DELIVERED_SALES_SQL),
    "cash_in_installments": (jobs.cash_in_installments, silver.CASH_IN_INSTALLMENTS_SQL),
    "seller_receivables": (jobs.seller_receivables, gold.SELLER_RECEIVABLES_SQL),
    "price_order_items": (jobs.price_order_items, pricing.PRICE_ORDER_ITEMS_SQL),
    "price_orders": (jobs.price_orders, pricing.PRICE_ORDERS_SQL),
    "currency_calendar": (jobs.currency_calendar, pricing.CURRENCY_CALENDAR_SQL),
    "missing_exchange_rates": (jobs.missing_exchange_rates, pricing.MISSING_EXCHANGE_RATES_SQL),
    "changed_rows_since_mark": (jobs.changed_rows_since_mark, jobs.CHANGED_ROWS_SINCE_MARK_SQL),
    "revenue_trend": (jobs.revenue_trend, analytics.REVENUE_TREND_SQL),
    "top_products": (jobs.top_products, analytics.TOP_PRODUCTS_SQL),
    "top_sellers": (jobs.top_sellers, analytics.TOP_SELLERS_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, analytics.REPEAT_PURCHASE_RATE_SQL),
    "order_value_by_segment": (jobs.order_value_by_segment, analytics.ORDER_VALUE_BY_SEGMENT_SQL),
    "installment_distribution": (jobs.installment_distribution, analytics.INSTALLMENT_DISTRIBUTION_SQL),
    "buyer_cohort_retention": (jobs.buyer_cohort_retention, analytics.BUYER_COHORT_RETENTION_SQL),
    "cash_flow_gap": (jobs.cash_flow_gap, analytics.CASH_FLOW_GAP_SQL),
    "interest_coverage": (jobs.interest_coverage, analytics.INTEREST_COVERAGE_SQL),
    "fx_impact": (jobs.fx_impact, analytics.FX_IMPACT_SQL),
    "currency_mix": (jobs.currency_mix, analytics.CURRENCY_MIX_SQL),
    "seller_terms_correlation": (jobs.seller_terms_correlation, analytics.SELLER_TERMS_CORRELATION_SQL),
    "cash_flow_scenarios": (jobs.cash_flow_scenarios, analytics.CASH_FLOW_SCENARIOS_SQL),
    "seller_receivables_by_id": (jobs.seller_receivables_by_id, analytics.SELLER_RECEIVABLES_BY_ID_SQL),
    "outstanding_payables": (jobs.outstanding_payables, analytics.OUTSTANDING_PAYABLES_SQL),
    "payables_fx_exposure": (jobs.payables_fx_exposure, analytics.PAYABLES_FX_EXPOSURE_SQL),
    "installments_outstanding": (jobs.installments_outstanding, analytics.INSTALLMENTS_OUTSTANDING_SQL),
    "monthly_fee_revenue": (jobs.monthly_fee_revenue, analytics.MONTHLY_FEE_REVENUE_SQL),
    "usd_conversion_gaps": (jobs.usd_conversion_gaps, analytics.USD_CONVERSION_GAPS_SQL),
    "product_rating_summary": (jobs.product_rating_summary, analytics.PRODUCT_RATING_SUMMARY_SQL),
    "order_status_mix": (jobs.order_status_mix, analytics.ORDER_STATUS_MIX_SQL),
    "late_order_quarantine": (jobs.late_order_quarantine, analytics.LATE_ORDER_QUARANTINE_SQL),
    "address_parse_failures": (jobs.address_parse_failures, analytics.ADDRESS_PARSE_FAILURES_SQL),
    "extract_version_summary": (jobs.extract_version_summary, jobs.EXTRACT_VERSION_SUMMARY_SQL),
    "check_not_null": (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, jobs.CHECK_UNIQUE_SQL),
    "check_relationship": (jobs.check_relationship, jobs.CHECK_RELATIONSHIP_SQL),
    "check_sums_match": (jobs.check_sums_match, jobs.CHECK_SUMS_MATCH_SQL),
    "data_quality_tests": (jobs.data_quality_tests, jobs.DATA_QUALITY_TESTS_SQL),
    "referential_integrity_report": (jobs.referential_integrity_report, jobs.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "month_close_restatement": (jobs.month_close_restatement, order_history.MONTH_CLOSE_RESTATEMENT_SQL),
    "refunds_after_payout": (jobs.refunds_after_payout, order_history.REFUNDS_AFTER_PAYOUT_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "seller_payout_run": (jobs.seller_payout_run, order_history.SELLER_PAYOUT_RUN_SQL),
    "daily_order_backlog": (jobs.daily_order_backlog, order_history.DAILY_ORDER_BACKLOG_SQL),
    "monthly_trial_balance": (jobs.monthly_trial_balance, ledger.MONTHLY_TRIAL_BALANCE_SQL),
    "tested_warehouse_build": (jobs.tested_warehouse_build, TESTED_BUILD_SQL),
    "raw_layer_load": (jobs.raw_layer_load, jobs.RAW_LAYER_LOAD_SQL),
}

# The odd tables (nulls, repeats, repeated keys) run the models and the money-heavy analyses.
ODD_CASES = [
    "bronze_orders",
    "bronze_order_items",
    "bronze_ratings",
    "bronze_users",
    "sales_info_usd",
    "cash_in_installments",
    "seller_receivables",
    "price_orders",
    "top_products",
    "buyer_cohort_retention",
    "payables_fx_exposure",
    "cash_flow_scenarios",
    "seller_terms_correlation",
    "extract_version_summary",
    "month_close_restatement",
    "seller_payout_run",
    "daily_order_backlog",
    "monthly_trial_balance",
    "tested_warehouse_build",
    "refunds_after_payout",
    "products_bought_together",
    "referential_integrity_report",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_sample_matches_statement(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, small_dir)), rows_of_duck(duck(small_dir), sql), rel=1e-7)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_statement(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql), rel=1e-7)
