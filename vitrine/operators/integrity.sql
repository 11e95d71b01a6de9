-- Feed checks and single-feed deduplication in plain SQL over the feeds as delivered.

-- name: constraint_violation_counts
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'product_categories' AS table_name, 'duplicate_key' AS rule,
           count(product_category_name) - count(DISTINCT product_category_name) AS violations FROM product_categories
    UNION ALL SELECT 'product_categories', 'null_key', count(*) FILTER (WHERE product_category_name IS NULL) FROM product_categories
    UNION ALL SELECT 'customers', 'duplicate_key', count(customer_id) - count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'customers', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'not_null', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM customers
    UNION ALL SELECT 'sellers', 'duplicate_key', count(seller_id) - count(DISTINCT seller_id) FROM sellers
    UNION ALL SELECT 'sellers', 'null_key', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
    UNION ALL SELECT 'geolocation', 'not_null', count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) FROM geolocation
    UNION ALL SELECT 'products', 'duplicate_key', count(product_id) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'products', 'null_key', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'order_headers', 'duplicate_key', count(order_id) - count(DISTINCT order_id) FROM order_headers
    UNION ALL SELECT 'order_headers', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM order_headers
    UNION ALL SELECT 'order_headers', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
    UNION ALL SELECT 'order_items', 'duplicate_key',
        count(*) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items
                                 WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) k) FROM order_items
    UNION ALL SELECT 'order_items', 'null_key', count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) FROM order_items
    UNION ALL SELECT 'order_items', 'not_null', count(*) FILTER (WHERE product_id IS NULL OR seller_id IS NULL) FROM order_items
    UNION ALL SELECT 'order_payments', 'duplicate_key',
        count(*) FILTER (WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments
                                 WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) k) FROM order_payments
    UNION ALL SELECT 'order_payments', 'null_key', count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) FROM order_payments
    UNION ALL SELECT 'order_reviews', 'duplicate_key', count(review_id) - count(DISTINCT review_id) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'null_key', count(*) FILTER (WHERE review_id IS NULL) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'score_range',
        count(*) FILTER (WHERE review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5) FROM order_reviews
) v

-- name: orphan_references
SELECT child_table, child_column, parent_table, CAST(orphan_rows AS BIGINT) AS orphan_rows,
       CAST(missing_keys AS BIGINT) AS missing_keys
FROM (
    SELECT 'products' AS child_table, 'product_category_name' AS child_column, 'product_categories' AS parent_table,
           count(*) AS orphan_rows, count(DISTINCT product_category_name) AS missing_keys
    FROM (SELECT DISTINCT * FROM products) c
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM product_categories
                                        WHERE product_category_name IS NOT NULL)
    UNION ALL
    SELECT 'order_headers', 'customer_id', 'customers', count(*), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT * FROM order_headers) c
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items', 'order_id', 'order_headers', count(*), count(DISTINCT order_id)
    FROM (SELECT DISTINCT * FROM order_items) c
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', count(*), count(DISTINCT product_id)
    FROM (SELECT DISTINCT * FROM order_items) c
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items', 'seller_id', 'sellers', count(*), count(DISTINCT seller_id)
    FROM (SELECT DISTINCT * FROM order_items) c
    WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
    UNION ALL
    SELECT 'order_payments', 'order_id', 'order_headers', count(*), count(DISTINCT order_id)
    FROM (SELECT DISTINCT * FROM order_payments) c
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'order_headers', count(*), count(DISTINCT order_id)
    FROM (SELECT DISTINCT * FROM order_reviews) c
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
) o

-- name: type_violations
SELECT table_name, column_name, kind, count(*) AS violations, min(v) AS example
FROM (
    SELECT 'product_categories' AS table_name, 'product_category_name' AS column_name, 'too_long' AS kind,
           product_category_name AS v FROM product_categories WHERE length(product_category_name) > 50
    UNION ALL SELECT 'product_categories', 'product_category_name_english', 'too_long', product_category_name_english
        FROM product_categories WHERE length(product_category_name_english) > 50
    UNION ALL SELECT 'customers', 'customer_id', 'too_long', customer_id FROM customers WHERE length(customer_id) > 32
    UNION ALL SELECT 'customers', 'customer_unique_id', 'too_long', customer_unique_id FROM customers
        WHERE length(customer_unique_id) > 32
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', 'too_long', customer_zip_code_prefix FROM customers
        WHERE length(customer_zip_code_prefix) > 5
    UNION ALL SELECT 'customers', 'customer_city', 'too_long', customer_city FROM customers WHERE length(customer_city) > 50
    UNION ALL SELECT 'customers', 'customer_state', 'too_long', customer_state FROM customers WHERE length(customer_state) > 2
    UNION ALL SELECT 'sellers', 'seller_id', 'too_long', seller_id FROM sellers WHERE length(seller_id) > 32
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'too_long', seller_zip_code_prefix FROM sellers
        WHERE length(seller_zip_code_prefix) > 5
    UNION ALL SELECT 'sellers', 'seller_city', 'too_long', seller_city FROM sellers WHERE length(seller_city) > 50
    UNION ALL SELECT 'sellers', 'seller_state', 'too_long', seller_state FROM sellers WHERE length(seller_state) > 2
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', 'too_long', geolocation_zip_code_prefix
        FROM geolocation WHERE length(geolocation_zip_code_prefix) > 5
    UNION ALL SELECT 'geolocation', 'geolocation_lat', 'out_of_range', CAST(geolocation_lat AS VARCHAR) FROM geolocation
        WHERE abs(geolocation_lat) >= 1000
    UNION ALL SELECT 'geolocation', 'geolocation_lng', 'out_of_range', CAST(geolocation_lng AS VARCHAR) FROM geolocation
        WHERE abs(geolocation_lng) >= 1000
    UNION ALL SELECT 'geolocation', 'geolocation_city', 'too_long', geolocation_city FROM geolocation
        WHERE length(geolocation_city) > 50
    UNION ALL SELECT 'geolocation', 'geolocation_state', 'too_long', geolocation_state FROM geolocation
        WHERE length(geolocation_state) > 2
    UNION ALL SELECT 'products', 'product_id', 'too_long', product_id FROM products WHERE length(product_id) > 32
    UNION ALL SELECT 'products', 'product_category_name', 'too_long', product_category_name FROM products
        WHERE length(product_category_name) > 50
    UNION ALL SELECT 'order_headers', 'order_id', 'too_long', order_id FROM order_headers WHERE length(order_id) > 32
    UNION ALL SELECT 'order_headers', 'customer_id', 'too_long', customer_id FROM order_headers WHERE length(customer_id) > 32
    UNION ALL SELECT 'order_headers', 'order_status', 'too_long', order_status FROM order_headers WHERE length(order_status) > 20
    UNION ALL SELECT 'order_items', 'order_id', 'too_long', order_id FROM order_items WHERE length(order_id) > 32
    UNION ALL SELECT 'order_items', 'product_id', 'too_long', product_id FROM order_items WHERE length(product_id) > 32
    UNION ALL SELECT 'order_items', 'seller_id', 'too_long', seller_id FROM order_items WHERE length(seller_id) > 32
    UNION ALL SELECT 'order_items', 'price', 'out_of_range', CAST(price AS VARCHAR) FROM order_items WHERE abs(price) >= 100000000
    UNION ALL SELECT 'order_items', 'freight_value', 'out_of_range', CAST(freight_value AS VARCHAR) FROM order_items
        WHERE abs(freight_value) >= 100000000
    UNION ALL SELECT 'order_payments', 'order_id', 'too_long', order_id FROM order_payments WHERE length(order_id) > 32
    UNION ALL SELECT 'order_payments', 'payment_type', 'too_long', payment_type FROM order_payments
        WHERE length(payment_type) > 20
    UNION ALL SELECT 'order_payments', 'payment_value', 'out_of_range', CAST(payment_value AS VARCHAR) FROM order_payments
        WHERE abs(payment_value) >= 100000000
    UNION ALL SELECT 'order_reviews', 'review_id', 'too_long', review_id FROM order_reviews WHERE length(review_id) > 32
    UNION ALL SELECT 'order_reviews', 'order_id', 'too_long', order_id FROM order_reviews WHERE length(order_id) > 32
) v
GROUP BY 1, 2, 3

-- name: geolocation_distinct
SELECT DISTINCT * FROM geolocation

-- name: zip_centroids
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       CAST(sum(geolocation_lat) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS DOUBLE)
           / CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS DOUBLE) AS lat,
       CAST(sum(geolocation_lng) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS DOUBLE)
           / CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS DOUBLE) AS lng
FROM geolocation_distinct
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1

-- name: dedupe_order_headers
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
                 order_approved_at NULLS LAST, order_delivered_carrier_date NULLS LAST,
                 order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST) AS rn
    FROM order_headers
) t WHERE rn = 1

-- name: dedupe_customers
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
                 customer_state NULLS LAST) AS rn
    FROM customers
) t WHERE rn = 1

-- name: dedupe_order_items
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST,
                 freight_value NULLS LAST) AS rn
    FROM order_items
) t WHERE rn = 1

-- name: dedupe_order_reviews
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY order_id NULLS LAST, review_score NULLS LAST, review_comment_title NULLS LAST,
                 review_comment_message NULLS LAST, review_creation_date NULLS LAST,
                 review_answer_timestamp NULLS LAST) AS rn
    FROM order_reviews
) t WHERE rn = 1

-- name: backfill_categories
SELECT product_category_name, product_category_name_english
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category_name
                                 ORDER BY product_category_name_english NULLS LAST) AS rn
    FROM product_categories
) t WHERE rn = 1
UNION ALL
SELECT DISTINCT product_category_name, CAST(NULL AS VARCHAR)
FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM product_categories
                                    WHERE product_category_name IS NOT NULL)

-- name: feed_column_profile
SELECT 'product_categories' AS table_name, 'product_category_name' AS column_name, count(*) AS rows, count(*) - count(product_category_name) AS nulls,
       count(DISTINCT product_category_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(product_category_name, '[ \t\n\r\f\v]*')) AS blanks
FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'product_category_name_english' AS column_name, count(*) AS rows, count(*) - count(product_category_name_english) AS nulls,
       count(DISTINCT product_category_name_english) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(product_category_name_english, '[ \t\n\r\f\v]*')) AS blanks
FROM product_categories
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(DISTINCT customer_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) AS blanks
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows, count(*) - count(customer_unique_id) AS nulls,
       count(DISTINCT customer_unique_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_unique_id, '[ \t\n\r\f\v]*')) AS blanks
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(customer_zip_code_prefix) AS nulls,
       count(DISTINCT customer_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_zip_code_prefix, '[ \t\n\r\f\v]*')) AS blanks
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows, count(*) - count(customer_city) AS nulls,
       count(DISTINCT customer_city) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_city, '[ \t\n\r\f\v]*')) AS blanks
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows, count(*) - count(customer_state) AS nulls,
       count(DISTINCT customer_state) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_state, '[ \t\n\r\f\v]*')) AS blanks
FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) - count(seller_id) AS nulls,
       count(DISTINCT seller_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(seller_id, '[ \t\n\r\f\v]*')) AS blanks
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(seller_zip_code_prefix) AS nulls,
       count(DISTINCT seller_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(seller_zip_code_prefix, '[ \t\n\r\f\v]*')) AS blanks
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS rows, count(*) - count(seller_city) AS nulls,
       count(DISTINCT seller_city) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(seller_city, '[ \t\n\r\f\v]*')) AS blanks
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS rows, count(*) - count(seller_state) AS nulls,
       count(DISTINCT seller_state) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(seller_state, '[ \t\n\r\f\v]*')) AS blanks
FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(geolocation_zip_code_prefix) AS nulls,
       count(DISTINCT geolocation_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(geolocation_zip_code_prefix, '[ \t\n\r\f\v]*')) AS blanks
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS rows, count(*) - count(geolocation_lat) AS nulls,
       count(DISTINCT geolocation_lat) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS rows, count(*) - count(geolocation_lng) AS nulls,
       count(DISTINCT geolocation_lng) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS rows, count(*) - count(geolocation_city) AS nulls,
       count(DISTINCT geolocation_city) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(geolocation_city, '[ \t\n\r\f\v]*')) AS blanks
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS rows, count(*) - count(geolocation_state) AS nulls,
       count(DISTINCT geolocation_state) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(geolocation_state, '[ \t\n\r\f\v]*')) AS blanks
FROM geolocation
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls,
       count(DISTINCT product_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(product_id, '[ \t\n\r\f\v]*')) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows, count(*) - count(product_category_name) AS nulls,
       count(DISTINCT product_category_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(product_category_name, '[ \t\n\r\f\v]*')) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, count(*) AS rows, count(*) - count(product_name_length) AS nulls,
       count(DISTINCT product_name_length) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, count(*) AS rows, count(*) - count(product_description_length) AS nulls,
       count(DISTINCT product_description_length) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows, count(*) - count(product_photos_qty) AS nulls,
       count(DISTINCT product_photos_qty) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows, count(*) - count(product_weight_g) AS nulls,
       count(DISTINCT product_weight_g) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows, count(*) - count(product_length_cm) AS nulls,
       count(DISTINCT product_length_cm) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows, count(*) - count(product_height_cm) AS nulls,
       count(DISTINCT product_height_cm) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows, count(*) - count(product_width_cm) AS nulls,
       count(DISTINCT product_width_cm) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM products
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls,
       count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(order_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(DISTINCT customer_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) - count(order_status) AS nulls,
       count(DISTINCT order_status) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(order_status, '[ \t\n\r\f\v]*')) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows, count(*) - count(order_purchase_timestamp) AS nulls,
       count(DISTINCT order_purchase_timestamp) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows, count(*) - count(order_approved_at) AS nulls,
       count(DISTINCT order_approved_at) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows, count(*) - count(order_delivered_carrier_date) AS nulls,
       count(DISTINCT order_delivered_carrier_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows, count(*) - count(order_delivered_customer_date) AS nulls,
       count(DISTINCT order_delivered_customer_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows, count(*) - count(order_estimated_delivery_date) AS nulls,
       count(DISTINCT order_estimated_delivery_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls,
       count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(order_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows, count(*) - count(order_item_id) AS nulls,
       count(DISTINCT order_item_id) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls,
       count(DISTINCT product_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(product_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) - count(seller_id) AS nulls,
       count(DISTINCT seller_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(seller_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows, count(*) - count(shipping_limit_date) AS nulls,
       count(DISTINCT shipping_limit_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls,
       count(DISTINCT price) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows, count(*) - count(freight_value) AS nulls,
       count(DISTINCT freight_value) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls,
       count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(order_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows, count(*) - count(payment_sequential) AS nulls,
       count(DISTINCT payment_sequential) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows, count(*) - count(payment_type) AS nulls,
       count(DISTINCT payment_type) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(payment_type, '[ \t\n\r\f\v]*')) AS blanks
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows, count(*) - count(payment_installments) AS nulls,
       count(DISTINCT payment_installments) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows, count(*) - count(payment_value) AS nulls,
       count(DISTINCT payment_value) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows, count(*) - count(review_id) AS nulls,
       count(DISTINCT review_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(review_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls,
       count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(order_id, '[ \t\n\r\f\v]*')) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows, count(*) - count(review_score) AS nulls,
       count(DISTINCT review_score) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows, count(*) - count(review_comment_title) AS nulls,
       count(DISTINCT review_comment_title) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(review_comment_title, '[ \t\n\r\f\v]*')) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows, count(*) - count(review_comment_message) AS nulls,
       count(DISTINCT review_comment_message) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(review_comment_message, '[ \t\n\r\f\v]*')) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows, count(*) - count(review_creation_date) AS nulls,
       count(DISTINCT review_creation_date) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows, count(*) - count(review_answer_timestamp) AS nulls,
       count(DISTINCT review_answer_timestamp) AS distinct_values, CAST(NULL AS BIGINT) AS blanks
FROM order_reviews

-- name: geolocation_outliers
SELECT * FROM geolocation_distinct
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND NOT (geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -28.84)

-- name: city_spelling_variants
WITH places AS (
    SELECT customer_city AS city, customer_state AS state FROM raw_customers
    UNION ALL SELECT seller_city, seller_state FROM raw_sellers
),
per_spelling AS (
    SELECT state, city, count(*) AS n,
           trim(translate(lower(regexp_replace(city, '[\x{0300}-\x{036f}]', '', 'g')),
                          'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn')) AS normalised_city
    FROM places WHERE city IS NOT NULL GROUP BY state, city
)
SELECT state, normalised_city, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS records,
       arg_min(city, (-n, city)) AS most_used_spelling
FROM per_spelling
GROUP BY state, normalised_city
HAVING count(*) >= 2
