-- Reports in plain SQL over the marts. Means and shares are exact sums divided once.

-- name: repeat_rate
SELECT count(*) AS people,
       count(*) FILTER (WHERE total_orders >= 2) AS repeat_people,
       CASE WHEN count(*) > 0 THEN 100.0 * CAST(count(*) FILTER (WHERE total_orders >= 2) AS DOUBLE)
                                   / CAST(count(*) AS DOUBLE) END AS repeat_pct
FROM customer_cohorts

-- name: order_count_distribution
SELECT total_orders, count(*) AS people,
       100.0 * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM customer_cohorts) AS DOUBLE) AS share_pct
FROM customer_cohorts
GROUP BY total_orders

-- name: retention_curve
SELECT CAST(k AS INTEGER) AS month_offset,
       count(*) AS cohorts,
       CAST(sum(g.cohort_size) AS BIGINT) AS cohort_people,
       CAST(coalesce(sum(a.active_customers), 0) AS BIGINT) AS active_people,
       100.0 * CAST(coalesce(sum(a.active_customers), 0) AS DOUBLE) / CAST(sum(g.cohort_size) AS DOUBLE)
           AS retention_pct
FROM (
    SELECT s.cohort_month, s.cohort_size, k
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM customer_cohorts GROUP BY cohort_month) s,
         range(0, 1000) r(k)
    WHERE s.cohort_month + to_months(CAST(k AS INTEGER)) <= (SELECT max(activity_month) FROM cohort_activity)
) g
LEFT JOIN cohort_activity a ON a.cohort_month = g.cohort_month AND a.months_since_first = g.k
GROUP BY k

-- name: rfm_summary
SELECT segment, count(*) AS people,
       100.0 * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM rfm_segments) AS DOUBLE) AS people_pct,
       100.0 * CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm_segments) AS DOUBLE) AS spend_pct,
       CAST(sum(monetary) AS DOUBLE) / CAST(count(monetary) AS DOUBLE) AS mean_ltv
FROM rfm_segments
GROUP BY segment

-- name: first_category_repeat
SELECT f.first_category,
       count(*) AS people,
       CAST(sum(c.total_spent) AS DOUBLE) / CAST(sum(c.total_orders) AS DOUBLE) AS avg_order_value,
       CAST(sum(c.total_orders) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_orders,
       100.0 * CAST(count(*) FILTER (WHERE c.total_orders >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_pct
FROM (
    SELECT customer_unique_id, category AS first_category
    FROM (
        SELECT customer_unique_id, category, row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id, order_item_id) AS rn
        FROM delivered_items
    ) t
    WHERE rn = 1
) f
JOIN customer_cohorts c ON c.customer_unique_id = f.customer_unique_id
GROUP BY f.first_category

-- name: overall_funnel
SELECT stage, stage_order, orders,
       100.0 * CAST(orders AS DOUBLE) / CAST(created AS DOUBLE) AS share_pct,
       100.0 * CAST(previous AS DOUBLE) / CAST(created AS DOUBLE)
           - 100.0 * CAST(orders AS DOUBLE) / CAST(created AS DOUBLE) AS step_loss_pct
FROM (
    SELECT 'created' AS stage, 1 AS stage_order, CAST(sum(orders_created) AS BIGINT) AS orders,
           CAST(NULL AS BIGINT) AS previous, sum(orders_created) AS created FROM order_funnel
    UNION ALL
    SELECT 'approved', 2, CAST(sum(orders_approved) AS BIGINT), CAST(sum(orders_created) AS BIGINT),
           sum(orders_created) FROM order_funnel
    UNION ALL
    SELECT 'shipped', 3, CAST(sum(orders_shipped) AS BIGINT), CAST(sum(orders_approved) AS BIGINT),
           sum(orders_created) FROM order_funnel
    UNION ALL
    SELECT 'delivered', 4, CAST(sum(orders_delivered) AS BIGINT), CAST(sum(orders_shipped) AS BIGINT),
           sum(orders_created) FROM order_funnel
) s

-- name: top_categories
SELECT measure, CAST(rank AS INTEGER) AS rank, category, value
FROM (
    SELECT measure, category, value,
           row_number() OVER (PARTITION BY measure ORDER BY value DESC, category ASC) AS rank
    FROM (
        SELECT 'orders' AS measure, category, CAST(orders AS DOUBLE) AS value FROM category_performance
        UNION ALL SELECT 'revenue', category, CAST(revenue AS DOUBLE) FROM category_performance
        UNION ALL SELECT 'avg_item_price', category, CAST(avg_item_price AS DOUBLE) FROM category_performance
        UNION ALL SELECT 'avg_review_score', category, CAST(avg_review_score AS DOUBLE) FROM category_performance
    ) m
    WHERE value IS NOT NULL
) r
WHERE rank <= 3

-- name: executive_kpis
SELECT count(*) AS orders,
       count(DISTINCT customer_unique_id) AS people,
       CAST(sum(order_total_value) AS DECIMAL(30, 2)) AS gmv,
       CAST(sum(order_total_value) AS DOUBLE) / CAST(count(order_total_value) AS DOUBLE) AS avg_order_value,
       CAST(sum(review_score) AS DOUBLE) / CAST(count(review_score) AS DOUBLE) AS avg_review_score
FROM delivered_orders

-- name: category_sales_trend
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, category,
       count(DISTINCT order_id) AS orders, count(*) AS items, CAST(sum(price) AS DECIMAL(30, 2)) AS revenue
FROM delivered_items
GROUP BY 1, 2

-- name: sales_cube
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS filters,
       month, customer_state, category, payment_type, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS people, count(*) AS items, CAST(sum(price) AS DECIMAL(30, 2)) AS revenue
FROM (
    SELECT i.order_id, i.price, i.category, e.customer_unique_id, e.customer_state, e.payment_type,
           CAST(date_trunc('month', e.order_purchase_timestamp) AS TIMESTAMP) AS month
    FROM delivered_items i JOIN orders_enriched e ON e.order_id = i.order_id
) lines
GROUP BY CUBE (month, customer_state, category, payment_type)
HAVING count(*) > 0

-- name: cross_sell_pairs
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
FROM (SELECT DISTINCT order_id, category FROM delivered_items) a
JOIN (SELECT DISTINCT order_id, category FROM delivered_items) b
  ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2

-- name: winback_audience
SELECT r.customer_unique_id, r.recency_days, r.monetary, t.category AS top_category,
       t.spend AS top_category_spend
FROM rfm_segments r
LEFT JOIN (
    SELECT customer_unique_id, category, spend
    FROM (
        SELECT customer_unique_id, category, spend,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY spend DESC NULLS LAST, category) AS rn
        FROM (
            SELECT customer_unique_id, category, CAST(sum(price) AS DECIMAL(30, 2)) AS spend
            FROM delivered_items GROUP BY 1, 2
        ) s
    ) x
    WHERE rn = 1
) t ON t.customer_unique_id = r.customer_unique_id
WHERE r.segment = 'At Risk' AND r.recency_days >= 60

-- name: reactivation_uplift
SELECT rate, at_risk_people,
       CAST(at_risk_people AS DOUBLE) * rate * avg_order_value AS uplift,
       100.0 * (CAST(at_risk_people AS DOUBLE) * rate * avg_order_value) / CAST(gmv AS DOUBLE) AS uplift_pct_of_gmv
FROM (SELECT count(*) FILTER (WHERE segment = 'At Risk') AS at_risk_people FROM rfm_segments) a,
     executive_kpis k,
     (SELECT 0.10::DOUBLE AS rate UNION ALL SELECT 0.20::DOUBLE) r

-- name: top_states
SELECT CAST(rank AS INTEGER) AS rank, customer_state, orders, revenue, share_pct
FROM (
    SELECT customer_state, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(30, 2)) AS revenue,
           100.0 * CAST(sum(orders) AS DOUBLE) / CAST((SELECT sum(orders) FROM unit_economics) AS DOUBLE) AS share_pct,
           row_number() OVER (ORDER BY sum(orders) DESC, customer_state ASC NULLS LAST) AS rank
    FROM unit_economics
    GROUP BY customer_state
) s
WHERE rank <= 3

-- name: weekly_gmv_moving_average
SELECT w.week, w.gmv,
       CAST(coalesce((SELECT sum(p.gmv) FROM weekly_metrics p
                      WHERE p.week BETWEEN w.week - INTERVAL 21 DAY AND w.week), 0) AS DOUBLE) / 4.0 AS gmv_4w_avg
FROM weekly_metrics w

-- name: monthly_gmv_growth
SELECT m.month, m.gmv, p.gmv AS prev_gmv,
       CASE WHEN p.gmv <> 0 THEN 100.0 * CAST(m.gmv - p.gmv AS DOUBLE) / CAST(p.gmv AS DOUBLE) END AS growth_pct
FROM monthly_metrics m
LEFT JOIN monthly_metrics p ON p.month = m.month - INTERVAL 1 MONTH

-- name: payment_mix_monthly
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month, p.payment_type,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(30, 2)) AS payment_value,
       CAST(sum(p.payment_installments) AS DOUBLE) / CAST(count(p.payment_installments) AS DOUBLE) AS avg_installments
FROM raw_order_payments p
JOIN raw_order_headers o ON o.order_id = p.order_id
GROUP BY 1, 2

-- name: installment_distribution
SELECT payment_installments, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(30, 2)) AS payment_value,
       100.0 * CAST(count(*) AS DOUBLE)
           / CAST((SELECT count(*) FROM raw_order_payments WHERE payment_type = 'credit_card') AS DOUBLE) AS share_pct
FROM raw_order_payments
WHERE payment_type = 'credit_card'
GROUP BY payment_installments

-- name: seller_scorecard
SELECT i.seller_id, s.seller_state, i.orders, i.items, i.revenue, i.freight, o.on_time_pct, o.avg_review_score
FROM (
    SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
           CAST(sum(price) AS DECIMAL(30, 2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(30, 2)) AS freight
    FROM delivered_items GROUP BY seller_id
) i
JOIN (
    SELECT seller_id,
           100.0 * CAST(count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS DOUBLE)
               / CAST(count(*) AS DOUBLE) AS on_time_pct,
           CAST(sum(review_score) AS DOUBLE) / CAST(count(review_score) AS DOUBLE) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id, order_delivered_customer_date, order_estimated_delivery_date,
                          review_score FROM delivered_items) d
    GROUP BY seller_id
) o ON o.seller_id = i.seller_id
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id

-- name: delivery_kpis
SELECT count(*) AS orders,
       CAST(sum(freight_value) AS DOUBLE) / CAST(count(freight_value) AS DOUBLE) AS mean_freight,
       100.0 * CAST(sum(freight_value) FILTER (WHERE order_total_value IS NOT NULL) AS DOUBLE)
           / CAST(sum(order_total_value) FILTER (WHERE freight_value IS NOT NULL) AS DOUBLE) AS freight_share_pct,
       100.0 * CAST(count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS on_time_pct,
       CAST(sum(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)) AS DOUBLE)
           / (CAST(count(order_delivered_customer_date) AS DOUBLE) * 86400000000.0) AS mean_delivery_days
FROM delivered_orders

-- name: rated_delivered
SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS delivery_micros
FROM delivered_orders
WHERE order_delivered_customer_date IS NOT NULL AND review_score IS NOT NULL

-- name: rating_by_delivery_bucket
SELECT CASE WHEN delivery_micros <= 7 * 86400000000 THEN '0-7'
            WHEN delivery_micros <= 14 * 86400000000 THEN '8-14'
            WHEN delivery_micros <= 21 * 86400000000 THEN '15-21'
            WHEN delivery_micros <= 30 * 86400000000 THEN '22-30'
            ELSE '30+' END AS bucket,
       count(*) AS orders,
       CAST(sum(review_score) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_score,
       100.0 * CAST(count(*) FILTER (WHERE review_score >= 4) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS positive_pct
FROM rated_delivered
GROUP BY 1

-- name: rating_delivery_slope
SELECT count(*) AS orders,
       CASE WHEN count(DISTINCT delivery_days_actual / 7.0) >= 2
            THEN regr_slope(CAST(review_score AS DOUBLE), delivery_days_actual / 7.0) END AS slope_per_week,
       CASE WHEN count(DISTINCT delivery_days_actual / 7.0) >= 2
            THEN regr_intercept(CAST(review_score AS DOUBLE), delivery_days_actual / 7.0) END AS intercept
FROM rated_delivered

-- name: delivery_performance_by_state
SELECT customer_state, count(*) AS orders,
       CAST(sum(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)) AS DOUBLE)
           / (CAST(count(order_delivered_customer_date) AS DOUBLE) * 86400000000.0) AS avg_delivery_days,
       100.0 * CAST(count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS on_time_pct,
       CAST(sum(freight_value) AS DOUBLE) / CAST(count(freight_value) AS DOUBLE) AS avg_freight
FROM delivered_orders
GROUP BY customer_state

-- name: shipping_lanes
SELECT s.seller_state, i.customer_state, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.freight_value) AS DOUBLE) / CAST(count(i.freight_value) AS DOUBLE) AS avg_freight,
       CAST(sum(i.delivery_micros) AS DOUBLE) / (CAST(count(i.delivery_micros) AS DOUBLE) * 86400000000.0)
           AS avg_delivery_days
FROM delivered_items i
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
GROUP BY 1, 2

-- name: review_response_times
SELECT CAST(date_trunc('month', review_creation_date) AS TIMESTAMP) AS month,
       count(*) AS reviews,
       count(review_answer_timestamp) AS answered,
       CAST(sum(date_diff('microsecond', review_creation_date, review_answer_timestamp)) AS DOUBLE)
           / (CAST(count(date_diff('microsecond', review_creation_date, review_answer_timestamp)) AS DOUBLE)
              * 3600000000.0) AS avg_answer_hours,
       100.0 * CAST(count(*) FILTER (WHERE regexp_matches(review_comment_message, '[^ \t\n\r\f\v]')) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS comment_pct
FROM raw_order_reviews
GROUP BY 1

-- name: order_timestamp_anomalies
SELECT order_id, order_status, array_to_string(list_sort(rules), ',') AS anomalies
FROM (
    SELECT order_id, order_status, list_filter([
        CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
        CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'carrier_before_approved' END,
        CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_carrier' END,
        CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
             THEN 'delivered_without_date' END,
        CASE WHEN order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered'
             THEN 'date_without_delivered' END
    ], lambda x: x IS NOT NULL) AS rules
    FROM raw_order_headers
) t
WHERE len(rules) > 0

-- name: customer_identity_map
SELECT c.customer_unique_id, count(*) AS customer_records,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders,
       count(DISTINCT c.customer_zip_code_prefix) AS zip_codes,
       count(DISTINCT c.customer_state) AS states
FROM raw_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n FROM raw_order_headers GROUP BY customer_id) o
  ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id

-- name: time_to_second_order
SELECT customer_unique_id,
       max(order_id) FILTER (WHERE rn = 1) AS first_order_id,
       max(order_id) FILTER (WHERE rn = 2) AS second_order_id,
       date_diff('microsecond', max(order_purchase_timestamp) FILTER (WHERE rn = 1),
                 max(order_purchase_timestamp) FILTER (WHERE rn = 2)) / 86400000000.0 AS days_between
FROM (
    SELECT customer_unique_id, order_id, order_purchase_timestamp,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM delivered_orders
) t
GROUP BY customer_unique_id
HAVING count(*) >= 2

-- name: cohort_ltv_curve
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS month_offset, g.cohort_size,
       CAST(coalesce(sum(o.order_total_value), 0) AS DECIMAL(30, 2)) AS cumulative_spend,
       CAST(coalesce(sum(o.order_total_value), 0) AS DOUBLE) / CAST(g.cohort_size AS DOUBLE) AS ltv_per_person
FROM (
    SELECT s.cohort_month, s.cohort_size, k
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM customer_cohorts GROUP BY cohort_month) s,
         range(0, 1000) r(k)
    WHERE s.cohort_month + to_months(CAST(k AS INTEGER))
          <= (SELECT max(date_trunc('month', order_purchase_timestamp)) FROM delivered_orders)
) g
LEFT JOIN (
    SELECT c.cohort_month, d.order_total_value,
           date_diff('month', c.cohort_month, date_trunc('month', d.order_purchase_timestamp)) AS m
    FROM delivered_orders d JOIN customer_cohorts c ON c.customer_unique_id = d.customer_unique_id
) o ON o.cohort_month = g.cohort_month AND o.m <= g.k
GROUP BY g.cohort_month, g.k, g.cohort_size

-- name: payment_reconciliation
SELECT o.order_id, o.order_status, p.payments_total, i.items_total,
       CAST(p.payments_total - i.items_total AS DECIMAL(30, 2)) AS difference
FROM raw_order_headers o
LEFT JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(30, 2)) AS payments_total
           FROM raw_order_payments GROUP BY order_id) p ON p.order_id = o.order_id
LEFT JOIN (SELECT order_id, CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DECIMAL(30, 2)) AS items_total
           FROM raw_order_items GROUP BY order_id) i ON i.order_id = o.order_id
WHERE (p.order_id IS NOT NULL OR i.order_id IS NOT NULL)
  AND p.payments_total IS DISTINCT FROM i.items_total

-- name: delivery_estimate_error
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, customer_state,
       count(*) AS orders,
       CAST(sum(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)) AS DOUBLE)
           / (CAST(count(*) AS DOUBLE) * 86400000000.0) AS mean_error_days,
       CAST(max(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)) AS DOUBLE)
           / 86400000000.0 AS max_error_days,
       100.0 * CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS late_pct
FROM delivered_orders
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2

-- name: seller_cohort_retention
WITH active AS (
    SELECT DISTINCT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS activity_month
    FROM delivered_items
),
cohorts AS (SELECT seller_id, min(activity_month) AS cohort_month FROM active GROUP BY seller_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, a.activity_month,
       CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since_first,
       count(*) AS active_sellers, any_value(s.cohort_size) AS cohort_size,
       100.0 * CAST(count(*) AS DOUBLE) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention_pct
FROM active a
JOIN cohorts c ON c.seller_id = a.seller_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3

-- name: seller_shipping_sla
SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
       count(*) AS items,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_items,
       100.0 * CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) AS late_pct
FROM raw_order_items i
JOIN raw_order_headers o ON o.order_id = i.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
GROUP BY 1, 2

-- name: review_word_scores
SELECT word, count(*) AS reviews, avg(review_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE review_score <= 2) / count(*) AS detractor_pct
FROM (
    SELECT DISTINCT review_id, review_score, unnest(regexp_extract_all(strip_accents(lower(
        coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''))), '\p{L}+')) AS word
    FROM raw_order_reviews WHERE review_score IS NOT NULL
)
GROUP BY word

-- name: rfm_measures_by_month
SELECT
    m.month, o.customer_unique_id,
    CAST(m.latest - max(CAST(o.order_purchase_timestamp AS DATE)) AS INTEGER) AS recency_days,
    count(*) AS frequency,
    CAST(round(sum(o.order_total_value), 2) AS DECIMAL(30, 2)) AS monetary
FROM (
    SELECT date_trunc('month', order_purchase_timestamp) AS month, max(CAST(order_purchase_timestamp AS DATE)) AS latest
    FROM delivered_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
) m
JOIN delivered_orders o ON date_trunc('month', o.order_purchase_timestamp) <= m.month
GROUP BY m.month, m.latest, o.customer_unique_id

-- name: segments_by_month
SELECT month, customer_unique_id,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
        WHEN r >= 4 OR (r = 3 AND f <= 2) THEN 'New & Recent'
        WHEN r = 3 THEN 'Potential Loyalists'
        WHEN greatest(f, m) >= 3 THEN 'At Risk'
        ELSE 'Lost'
    END AS segment
FROM (
    SELECT month, customer_unique_id,
        ntile(5) OVER (PARTITION BY month ORDER BY recency_days DESC, customer_unique_id) AS r,
        ntile(5) OVER (PARTITION BY month ORDER BY frequency, recency_days DESC, customer_unique_id) AS f,
        ntile(5) OVER (PARTITION BY month ORDER BY monetary NULLS LAST, customer_unique_id) AS m
    FROM rfm_measures_by_month
)

-- name: segment_migration
SELECT CAST(month AS TIMESTAMP) AS month, previous_segment, segment, count(*) AS people
FROM (
    SELECT month, segment, lag(segment) OVER (PARTITION BY customer_unique_id ORDER BY month) AS previous_segment
    FROM segments_by_month
)
GROUP BY ALL

-- name: buying_months
SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month, sum(order_total_value) AS spent
FROM delivered_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL

-- name: buyer_movement
SELECT CAST(coalesce(b.month, a.month + INTERVAL 1 MONTH) AS TIMESTAMP) AS month,
    CASE
        WHEN b.month IS NULL THEN 'lost'
        WHEN a.month IS NOT NULL THEN 'retained'
        WHEN b.month = (SELECT min(month) FROM buying_months f WHERE f.customer_unique_id = b.customer_unique_id) THEN 'new'
        ELSE 'reactivated'
    END AS movement,
    count(*) AS people,
    CAST(sum(CASE WHEN b.month IS NULL THEN a.spent ELSE b.spent END) AS DECIMAL(30, 2)) AS gmv
FROM buying_months b
FULL JOIN buying_months a ON a.customer_unique_id = b.customer_unique_id AND a.month + INTERVAL 1 MONTH = b.month
WHERE b.month IS NOT NULL OR a.month < (SELECT max(month) FROM buying_months)
GROUP BY 1, 2
