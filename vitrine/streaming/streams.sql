-- Final results of the streams, stated as batch queries over the feeds.

-- name: stream_order_dedupe
SELECT * FROM dedupe_order_headers

-- name: stream_order_funnel
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month,
       count(*) AS orders_created,
       count(*) FILTER (WHERE order_status NOT IN ('canceled', 'unavailable')) AS orders_approved,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS orders_shipped,
       count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS orders_delivered,
       count(*) FILTER (WHERE order_status = 'delivered') AS orders_completed
FROM dedupe_order_headers
GROUP BY 1

-- name: stream_late_delivery_alerts
SELECT order_id, customer_id,
       date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0
           AS days_late
FROM dedupe_order_headers
WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date

-- name: stream_daily_item_sales
SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.price) AS DECIMAL(30, 2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(30, 2)) AS freight
FROM dedupe_order_items i
JOIN raw_order_headers o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1

-- name: stream_seller_hourly_sales
SELECT i.seller_id, CAST(date_trunc('hour', o.order_purchase_timestamp) AS TIMESTAMP) AS hour, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(30, 2)) AS revenue
FROM dedupe_order_items i
JOIN raw_order_headers o ON o.order_id = i.order_id
GROUP BY 1, 2

-- name: stream_review_scores_daily
SELECT CAST(review_creation_date AS DATE) AS date, count(*) AS reviews,
       count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS scored,
       CAST(sum(review_score) FILTER (WHERE review_score BETWEEN 1 AND 5) AS DOUBLE)
           / CAST(count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS DOUBLE) AS avg_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM dedupe_order_reviews
GROUP BY 1

-- name: stream_raw_ingest
SELECT 'product_categories' AS table_name, count(*) AS rows_loaded FROM raw_product_categories
UNION ALL SELECT 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'order_headers', count(*) FROM raw_order_headers
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM raw_order_reviews
