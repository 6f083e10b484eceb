"""Every analysis with a SQL statement of its result agrees with DuckDB on it, row for row."""

import datetime as dt

import pytest

from spokeline.plans import (audits, backlog, baskets, behaviour, customers, inventory, products, quality, staff, stores,
                             transfers, trends)
from tests.oracle import assert_same

AS_OF = dt.date(2019, 6, 30)

CASES = {
    "customer_retention": (customers.customer_retention, {}, customers.CUSTOMER_RETENTION_SQL),
    "store_retention": (customers.store_retention, {}, customers.STORE_RETENTION_SQL),
    "most_frequent_customers": (customers.most_frequent_customers, {}, customers.MOST_FREQUENT_CUSTOMERS_SQL),
    "top_spenders": (customers.top_spenders, {}, customers.TOP_SPENDERS_SQL),
    "customer_order_value": (customers.customer_order_value, {}, customers.CUSTOMER_ORDER_VALUE_SQL),
    "frequent_customer_order_value": (customers.frequent_customer_order_value, {},
                                      customers.FREQUENT_CUSTOMER_ORDER_VALUE_SQL),
    "customer_report": (customers.customer_report, {"as_of": AS_OF}, customers.CUSTOMER_REPORT_SQL),
    "customer_segment_summary": (customers.customer_segment_summary, {"as_of": AS_OF},
                                 customers.CUSTOMER_SEGMENT_SUMMARY_SQL),
    "annual_store_revenue": (stores.annual_store_revenue, {}, stores.ANNUAL_STORE_REVENUE_SQL),
    "top_categories_per_store": (stores.top_categories_per_store, {}, stores.TOP_CATEGORIES_PER_STORE_SQL),
    "order_date_range": (stores.order_date_range, {}, stores.ORDER_DATE_RANGE_SQL),
    "delivery_performance": (stores.delivery_performance, {}, stores.DELIVERY_PERFORMANCE_SQL),
    "brand_units": (products.brand_units, {}, products.BRAND_UNITS_SQL),
    "brand_revenue": (products.brand_revenue, {}, products.BRAND_REVENUE_SQL),
    "brand_discounts": (products.brand_discounts, {}, products.BRAND_DISCOUNTS_SQL),
    "category_discounts": (products.category_discounts, {}, products.CATEGORY_DISCOUNTS_SQL),
    "product_revenue_per_unit": (products.product_revenue_per_unit, {}, products.PRODUCT_REVENUE_PER_UNIT_SQL),
    "unsold_products": (products.unsold_products, {}, products.UNSOLD_PRODUCTS_SQL),
    "brand_category_revenue_cube": (products.brand_category_revenue_cube, {},
                                    products.BRAND_CATEGORY_REVENUE_CUBE_SQL),
    "product_rank_in_category": (products.product_rank_in_category, {}, products.PRODUCT_RANK_IN_CATEGORY_SQL),
    "line_price_deviation": (products.line_price_deviation, {}, products.LINE_PRICE_DEVIATION_SQL),
    "discount_band_summary": (products.discount_band_summary, {}, products.DISCOUNT_BAND_SUMMARY_SQL),
    "repeat_order_categories": (baskets.repeat_order_categories, {}, baskets.REPEAT_ORDER_CATEGORIES_SQL),
    "product_pairs_by_id": (baskets.product_pairs_by_id, {}, baskets.PRODUCT_PAIRS_BY_ID_SQL),
    "product_pairs_by_name": (baskets.product_pairs_by_name, {}, baskets.PRODUCT_PAIRS_BY_NAME_SQL),
    "ids_with_many_names": (quality.ids_with_many_names, {}, quality.IDS_WITH_MANY_NAMES_SQL),
    "names_with_many_ids": (quality.names_with_many_ids, {}, quality.NAMES_WITH_MANY_IDS_SQL),
    "duplicate_name_id_lists": (quality.duplicate_name_id_lists, {}, quality.DUPLICATE_NAME_ID_LISTS_SQL),
    "referential_integrity_report": (audits.referential_integrity_report, {}, audits.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "orders_without_lines": (audits.orders_without_lines, {}, audits.ORDERS_WITHOUT_LINES_SQL),
    "customers_without_orders": (audits.customers_without_orders, {}, audits.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "order_date_anomalies": (audits.order_date_anomalies, {}, audits.ORDER_DATE_ANOMALIES_SQL),
    "duplicate_customer_candidates": (audits.duplicate_customer_candidates, {},
                                      audits.DUPLICATE_CUSTOMER_CANDIDATES_SQL),
    "product_name_year_mismatch": (audits.product_name_year_mismatch, {}, audits.PRODUCT_NAME_YEAR_MISMATCH_SQL),
    "order_version_audit": (audits.order_version_audit, {}, audits.ORDER_VERSION_AUDIT_SQL),
    "brand_name_collisions": (audits.brand_name_collisions, {}, audits.BRAND_NAME_COLLISIONS_SQL),
    "customers_validate": (audits.customers_validate, {}, audits.CUSTOMERS_VALIDATE_SQL),
    "order_lines_validate": (audits.order_lines_validate, {}, audits.ORDER_LINES_VALIDATE_SQL),
    "stock_value_by_store": (inventory.stock_value_by_store, {}, inventory.STOCK_VALUE_BY_STORE_SQL),
    "stock_outs_of_sellers": (inventory.stock_outs_of_sellers, {}, inventory.STOCK_OUTS_OF_SELLERS_SQL),
    "dead_stock": (inventory.dead_stock, {}, inventory.DEAD_STOCK_SQL),
    "stock_cover_days": (inventory.stock_cover_days, {}, inventory.STOCK_COVER_DAYS_SQL),
    "brand_stock_turnover": (inventory.brand_stock_turnover, {}, inventory.BRAND_STOCK_TURNOVER_SQL),
    "staff_sales_performance": (staff.staff_sales_performance, {}, staff.STAFF_SALES_PERFORMANCE_SQL),
    "staff_hierarchy": (staff.staff_hierarchy, {}, staff.STAFF_HIERARCHY_SQL),
    "monthly_store_revenue_growth": (trends.monthly_store_revenue_growth, {}, trends.MONTHLY_STORE_REVENUE_GROWTH_SQL),
    "store_rolling_revenue": (trends.store_rolling_revenue, {}, trends.STORE_ROLLING_REVENUE_SQL),
    "shipping_delay_stats": (trends.shipping_delay_stats, {}, trends.SHIPPING_DELAY_STATS_SQL),
    "basket_size_distribution": (trends.basket_size_distribution, {}, trends.BASKET_SIZE_DISTRIBUTION_SQL),
    "customer_category_mix": (behaviour.customer_category_mix, {}, behaviour.CUSTOMER_CATEGORY_MIX_SQL),
    "customer_rfm_scores": (behaviour.customer_rfm_scores, {"as_of": AS_OF}, behaviour.CUSTOMER_RFM_SCORES_SQL),
    "cohort_retention_monthly": (behaviour.cohort_retention_monthly, {}, behaviour.COHORT_RETENTION_MONTHLY_SQL),
    "cross_store_customers": (behaviour.cross_store_customers, {}, behaviour.CROSS_STORE_CUSTOMERS_SQL),
    "repeat_purchase_interval": (behaviour.repeat_purchase_interval, {}, behaviour.REPEAT_PURCHASE_INTERVAL_SQL),
    "month_end_order_backlog": (backlog.month_end_order_backlog, {}, backlog.MONTH_END_ORDER_BACKLOG_SQL),
    "stock_transfer_plan": (transfers.stock_transfer_plan, {}, transfers.STOCK_TRANSFER_PLAN_SQL),
    "next_order_categories": (behaviour.next_order_categories, {}, behaviour.NEXT_ORDER_CATEGORIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    fn, params, sql = CASES[name]
    rows = assert_same(fn(spark, folder, **params), folder, sql)
    if name not in ("ids_with_many_names", "product_name_year_mismatch"):
        assert rows > 0
