WITH placed AS (
    SELECT DISTINCT customer_code, trade_no, trade_time
    FROM order_docs WHERE customer_code <> '' AND trade_time IS NOT NULL
), paused AS (
    SELECT *, trade_time >= INTERVAL 30 MINUTE + lag(trade_time) OVER (
        PARTITION BY customer_code ORDER BY trade_time) AS after_pause
    FROM placed
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY customer_code ORDER BY trade_time) AS burst
    FROM paused
)
SELECT
    customer_code,
    min(trade_time) AS first_order_time,
    max(trade_time) AS last_order_time,
    count(DISTINCT trade_no) AS order_count
FROM numbered
GROUP BY customer_code, burst
HAVING order_count > 1
