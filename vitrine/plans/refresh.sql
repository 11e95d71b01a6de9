-- Results of the writing jobs over the raw layer: per-feed load counts, mart counts with control totals, and
-- the row counts of every table a full refresh writes.

-- name: load_raw_layer
SELECT table_name, rows_read, rows_rejected, rows_loaded FROM (
    SELECT 'product_categories' AS table_name, (SELECT count(*) FROM product_categories) AS rows_read,
           (SELECT count(*) FROM product_categories) - (SELECT count(*) FROM passed_product_categories) AS rows_rejected,
           (SELECT count(*) FROM raw_product_categories) AS rows_loaded
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers),
           (SELECT count(*) FROM customers) - (SELECT count(*) FROM passed_customers), (SELECT count(*) FROM raw_customers)
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers),
           (SELECT count(*) FROM sellers) - (SELECT count(*) FROM passed_sellers), (SELECT count(*) FROM raw_sellers)
    UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation),
           (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM passed_geolocation),
           (SELECT count(*) FROM raw_geolocation)
    UNION ALL SELECT 'products', (SELECT count(*) FROM products),
           (SELECT count(*) FROM products) - (SELECT count(*) FROM passed_products), (SELECT count(*) FROM raw_products)
    UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers),
           (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM passed_order_headers)
           + (SELECT count(*) FROM unique_order_headers) - (SELECT count(*) FROM raw_order_headers),
           (SELECT count(*) FROM raw_order_headers)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
           (SELECT count(*) FROM order_items) - (SELECT count(*) FROM passed_order_items)
           + (SELECT count(*) FROM unique_order_items) - (SELECT count(*) FROM raw_order_items),
           (SELECT count(*) FROM raw_order_items)
    UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments),
           (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM passed_order_payments)
           + (SELECT count(*) FROM unique_order_payments) - (SELECT count(*) FROM raw_order_payments),
           (SELECT count(*) FROM raw_order_payments)
    UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
           (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM passed_order_reviews)
           + (SELECT count(*) FROM unique_order_reviews) - (SELECT count(*) FROM raw_order_reviews),
           (SELECT count(*) FROM raw_order_reviews)
) c

-- name: build_marts
SELECT 'orders_enriched' AS mart, count(*) AS row_count, CAST(sum(order_total_value) AS DECIMAL(38, 2)) AS control_sum FROM orders_enriched
UNION ALL SELECT 'products_enriched', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM products_enriched
UNION ALL SELECT 'daily_metrics', count(*), CAST(sum(gmv) AS DECIMAL(38, 2)) FROM daily_metrics
UNION ALL SELECT 'weekly_metrics', count(*), CAST(sum(gmv) AS DECIMAL(38, 2)) FROM weekly_metrics
UNION ALL SELECT 'monthly_metrics', count(*), CAST(sum(gmv) AS DECIMAL(38, 2)) FROM monthly_metrics
UNION ALL SELECT 'customer_cohorts', count(*), CAST(sum(total_spent) AS DECIMAL(38, 2)) FROM customer_cohorts
UNION ALL SELECT 'cohort_activity', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM cohort_activity
UNION ALL SELECT 'order_funnel', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM order_funnel
UNION ALL SELECT 'rfm_segments', count(*), CAST(sum(monetary) AS DECIMAL(38, 2)) FROM rfm_measures
UNION ALL SELECT 'category_performance', count(*), CAST(sum(total_gmv) AS DECIMAL(38, 2)) FROM category_performance
UNION ALL SELECT 'unit_economics', count(*), CAST(sum(revenue) AS DECIMAL(38, 2)) FROM unit_economics
UNION ALL SELECT 'satisfaction_metrics', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM satisfaction_metrics

-- name: full_refresh
SELECT 'product_categories' AS table_name, 'raw' AS layer, count(*) AS row_count FROM raw_product_categories
UNION ALL SELECT 'customers', 'raw', count(*) FROM raw_customers
UNION ALL SELECT 'sellers', 'raw', count(*) FROM raw_sellers
UNION ALL SELECT 'geolocation', 'raw', count(*) FROM raw_geolocation
UNION ALL SELECT 'products', 'raw', count(*) FROM raw_products
UNION ALL SELECT 'order_headers', 'raw', count(*) FROM raw_order_headers
UNION ALL SELECT 'order_items', 'raw', count(*) FROM raw_order_items
UNION ALL SELECT 'order_payments', 'raw', count(*) FROM raw_order_payments
UNION ALL SELECT 'order_reviews', 'raw', count(*) FROM raw_order_reviews
UNION ALL SELECT 'orders_enriched', 'mart', count(*) FROM orders_enriched
UNION ALL SELECT 'products_enriched', 'mart', count(*) FROM products_enriched
UNION ALL SELECT 'daily_metrics', 'mart', count(*) FROM daily_metrics
UNION ALL SELECT 'weekly_metrics', 'mart', count(*) FROM weekly_metrics
UNION ALL SELECT 'monthly_metrics', 'mart', count(*) FROM monthly_metrics
UNION ALL SELECT 'customer_cohorts', 'mart', count(*) FROM customer_cohorts
UNION ALL SELECT 'cohort_activity', 'mart', count(*) FROM cohort_activity
UNION ALL SELECT 'order_funnel', 'mart', count(*) FROM order_funnel
UNION ALL SELECT 'rfm_segments', 'mart', count(*) FROM rfm_measures
UNION ALL SELECT 'category_performance', 'mart', count(*) FROM category_performance
UNION ALL SELECT 'unit_economics', 'mart', count(*) FROM unit_economics
UNION ALL SELECT 'satisfaction_metrics', 'mart', count(*) FROM satisfaction_metrics
