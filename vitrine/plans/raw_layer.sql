-- The raw layer in plain SQL: each feed validated, deduplicated per key (smallest row by the non-key columns,
-- NULLs last), the category lookup completed, and rows whose parent was not loaded rejected.
-- Sections are named relations; a statement is assembled from the sections it uses.

-- name: passed_products
SELECT *
FROM products
WHERE product_id IS NOT NULL
  AND coalesce(length(product_id) <= 32, true)
  AND coalesce(length(product_category_name) <= 50, true)

-- name: passed_product_categories
SELECT * FROM product_categories
WHERE product_category_name IS NOT NULL
  AND coalesce(length(product_category_name) <= 50, true)
  AND coalesce(length(product_category_name_english) <= 50, true)

-- name: lookup_categories
SELECT product_category_name, product_category_name_english
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_category_name
        ORDER BY product_category_name_english ASC NULLS LAST
    ) AS rn
    FROM passed_product_categories
) t
WHERE rn = 1

-- name: raw_product_categories
SELECT product_category_name, product_category_name_english FROM lookup_categories
UNION ALL
SELECT DISTINCT p.product_category_name, CAST(NULL AS VARCHAR)
FROM passed_products p
WHERE p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN (SELECT product_category_name FROM lookup_categories)

-- name: passed_customers
SELECT * FROM customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  AND coalesce(length(customer_id) <= 32, true)
  AND coalesce(length(customer_unique_id) <= 32, true)
  AND coalesce(length(customer_zip_code_prefix) <= 5, true)
  AND coalesce(length(customer_city) <= 50, true)
  AND coalesce(length(customer_state) <= 2, true)

-- name: raw_customers
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
                 customer_city ASC NULLS LAST, customer_state ASC NULLS LAST
    ) AS rn
    FROM passed_customers
) t
WHERE rn = 1

-- name: passed_sellers
SELECT * FROM sellers
WHERE seller_id IS NOT NULL
  AND coalesce(length(seller_id) <= 32, true)
  AND coalesce(length(seller_zip_code_prefix) <= 5, true)
  AND coalesce(length(seller_city) <= 50, true)
  AND coalesce(length(seller_state) <= 2, true)

-- name: raw_sellers
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY seller_id
        ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST, seller_state ASC NULLS LAST
    ) AS rn
    FROM passed_sellers
) t
WHERE rn = 1

-- name: passed_geolocation
SELECT * FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
  AND coalesce(length(geolocation_zip_code_prefix) <= 5, true)
  AND coalesce(length(geolocation_city) <= 50, true)
  AND coalesce(length(geolocation_state) <= 2, true)

-- name: raw_geolocation
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM passed_geolocation

-- name: raw_products
SELECT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_category_name ASC NULLS LAST, product_name_length ASC NULLS LAST,
                 product_description_length ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
                 product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
                 product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST
    ) AS rn
    FROM passed_products
) t
WHERE rn = 1

-- name: passed_order_headers
SELECT * FROM order_headers
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(length(order_id) <= 32, true)
  AND coalesce(length(customer_id) <= 32, true)
  AND coalesce(length(order_status) <= 20, true)

-- name: unique_order_headers
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
                 order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
                 order_estimated_delivery_date ASC NULLS LAST
    ) AS rn
    FROM passed_order_headers
) t
WHERE rn = 1

-- name: raw_order_headers
SELECT * FROM unique_order_headers
WHERE customer_id IN (SELECT customer_id FROM raw_customers)

-- name: passed_order_items
SELECT * FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
  AND coalesce(length(order_id) <= 32, true)
  AND coalesce(length(product_id) <= 32, true)
  AND coalesce(length(seller_id) <= 32, true)

-- name: unique_order_items
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
                 price ASC NULLS LAST, freight_value ASC NULLS LAST
    ) AS rn
    FROM passed_order_items
) t
WHERE rn = 1

-- name: raw_order_items
SELECT * FROM unique_order_items
WHERE order_id IN (SELECT order_id FROM raw_order_headers)
  AND product_id IN (SELECT product_id FROM raw_products)
  AND seller_id IN (SELECT seller_id FROM raw_sellers)

-- name: passed_order_payments
SELECT * FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  AND coalesce(length(order_id) <= 32, true)
  AND coalesce(length(payment_type) <= 20, true)

-- name: unique_order_payments
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential
        ORDER BY payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST, payment_value ASC NULLS LAST
    ) AS rn
    FROM passed_order_payments
) t
WHERE rn = 1

-- name: raw_order_payments
SELECT * FROM unique_order_payments
WHERE order_id IN (SELECT order_id FROM raw_order_headers)

-- name: passed_order_reviews
SELECT * FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
  AND (review_score IS NULL OR review_score BETWEEN 1 AND 5)
  AND coalesce(length(review_id) <= 32, true)
  AND coalesce(length(order_id) <= 32, true)

-- name: unique_order_reviews
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY order_id ASC NULLS LAST, review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST,
                 review_comment_message ASC NULLS LAST, review_creation_date ASC NULLS LAST,
                 review_answer_timestamp ASC NULLS LAST
    ) AS rn
    FROM passed_order_reviews
) t
WHERE rn = 1

-- name: raw_order_reviews
SELECT * FROM unique_order_reviews
WHERE order_id IN (SELECT order_id FROM raw_order_headers)
