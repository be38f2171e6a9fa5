-- uses: current_orders
SELECT
    warehouse_name,
    logistic_name,
    count(*) AS due_orders,
    count(*) FILTER (consign_time > last_ship_time) AS late_orders,
    count(*) FILTER (consign_time IS NULL) AS unshipped_orders,
    (late_orders + unshipped_orders) / due_orders AS breach_rate,
    avg((epoch_us(consign_time) - epoch_us(last_ship_time)) / 3600e6)
        FILTER (consign_time > last_ship_time) AS mean_hours_late
FROM current_orders
WHERE last_ship_time < TIMESTAMP '2025-06-26' AND trade_status IS DISTINCT FROM 90
GROUP BY warehouse_name, logistic_name
