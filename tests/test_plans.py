"""Physical plans stay distributed: no Cartesian products, no nested-loop joins, no
row-at-a-time Python UDFs, and a single-partition exchange only to finish a global
aggregate (after map-side partial aggregation), never under a window or sort."""

import pytest

from spokeline.plans import audits, baskets, behaviour, customers, inventory, products, quality, stores, trends

ANALYSES = [
    customers.customer_retention, customers.store_retention, customers.most_frequent_customers,
    customers.top_spenders, customers.customer_order_value, customers.frequent_customer_order_value,
    stores.annual_store_revenue, stores.top_categories_per_store, stores.delivery_performance,
    products.brand_units, products.brand_revenue, products.brand_discounts, products.category_discounts,
    products.product_revenue_per_unit, products.unsold_products, products.brand_category_revenue_cube,
    products.product_rank_in_category, products.line_price_deviation, products.discount_band_summary,
    baskets.repeat_order_categories, baskets.product_pairs_by_id, baskets.product_pairs_by_name,
    quality.ids_with_many_names, quality.names_with_many_ids, quality.duplicate_name_id_lists,
    audits.orders_without_lines, audits.customers_without_orders, audits.order_date_anomalies,
    audits.duplicate_customer_candidates, audits.order_version_audit, audits.product_name_year_mismatch,
    inventory.stock_value_by_store, inventory.stock_outs_of_sellers, inventory.dead_stock,
    inventory.stock_cover_days, inventory.brand_stock_turnover, trends.monthly_store_revenue_growth,
    trends.store_rolling_revenue, trends.shipping_delay_stats, trends.basket_size_distribution,
    behaviour.customer_category_mix, behaviour.cohort_retention_monthly, behaviour.cross_store_customers,
    behaviour.repeat_purchase_interval, behaviour.next_order_categories,
]


@pytest.mark.parametrize("fn", ANALYSES, ids=lambda f: f.__name__)
def test_plan_is_distributed(spark, sf001, fn, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        fn(spark, sf001).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    lines = [line for line in plan.splitlines() if line.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1]
            assert "Aggregate(keys=[]" in parent, f"single-partition exchange under: {parent.strip()}"
