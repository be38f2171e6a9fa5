-- uses: current_orders
WITH dated AS (
    SELECT *, date_trunc('month', min(trade_time) OVER (PARTITION BY customer_code))::DATE AS cohort
    FROM current_orders
    WHERE trade_time IS NOT NULL AND customer_code <> ''
), sizes AS (
    SELECT cohort, count(DISTINCT customer_code) AS cohort_size FROM dated GROUP BY ALL
)
SELECT
    cohort AS cohort_month,
    date_diff('month', cohort, trade_time)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_code) AS active_customers,
    count(*) AS order_count,
    coalesce(sum(payment), 0)::DECIMAL(28, 4) AS paid_amount,
    active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
