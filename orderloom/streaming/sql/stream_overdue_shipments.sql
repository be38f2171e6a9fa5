-- uses: current_orders
SELECT
    trade_no, warehouse_name, trade_status, last_ship_time,
    (epoch_us(clock) - epoch_us(last_ship_time)) // 1000000 AS seconds_overdue
FROM (SELECT *, (SELECT max(landed_at) FROM order_docs) AS clock FROM current_orders)
WHERE pay_time IS NOT NULL AND consign_time IS NULL AND last_ship_time < clock
    AND trade_status IS DISTINCT FROM 90
