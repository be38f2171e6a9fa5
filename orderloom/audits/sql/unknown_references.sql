-- uses: current_orders, active_warehouses
SELECT
    field_name,
    field_value,
    count(*) AS order_count,
    min(trade_time) AS first_order_time,
    max(trade_time) AS last_order_time
FROM (
    SELECT 'shop_id' AS field_name, nullif(shop_id, '') AS field_value, trade_time
    FROM current_orders
    WHERE (nullif(shop_id, '') IN (SELECT shop_id FROM channels)) IS NOT TRUE
    UNION ALL
    SELECT 'warehouse_code', nullif(warehouse_code, ''), trade_time
    FROM current_orders
    WHERE (nullif(warehouse_code, '') IN (SELECT warehouse_code FROM active_warehouses)) IS NOT TRUE
    UNION ALL
    SELECT 'trade_status', trade_status::VARCHAR, trade_time
    FROM current_orders
    WHERE (trade_status IN (SELECT trade_status FROM trade_statuses)) IS NOT TRUE)
GROUP BY ALL
