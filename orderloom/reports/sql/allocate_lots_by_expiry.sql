-- uses: current_lines
-- Overlaps every line's stretch of the running demand with every lot's stretch of the supply.
WITH demand AS (
    SELECT
        shipping_warehouse AS warehouse_name, goods_no, spec_name, trade_no, line_pos, sell_count,
        sum(sell_count) OVER (
            PARTITION BY shipping_warehouse, goods_no, spec_name
            ORDER BY trade_time NULLS LAST, trade_no, line_pos) AS wanted
    FROM current_lines
    WHERE trade_status = 30 AND sell_count > 0
), supply AS (
    SELECT
        warehouse_name, goods_no, spec_name, batch_no, expiry_date,
        sum(TRY_CAST(available_qty::VARCHAR AS DECIMAL(36, 4))) AS size,
        sum(size) OVER (
            PARTITION BY warehouse_name, goods_no, spec_name
            ORDER BY expiry_date, batch_no NULLS LAST) AS offered
    FROM lot_records
    WHERE isfinite(available_qty) AND available_qty > 0 AND expiry_date >= DATE '2025-06-25'
    GROUP BY warehouse_name, goods_no, spec_name, batch_no, expiry_date
), served AS (
    SELECT
        trade_no, line_pos, batch_no, expiry_date,
        least(wanted, offered) - greatest(wanted - sell_count, offered - size) AS quantity
    FROM demand JOIN supply USING (warehouse_name, goods_no, spec_name)
    WHERE size > 0 AND quantity > 0
)
SELECT * REPLACE (quantity::DECIMAL(18, 4) AS quantity) FROM served
UNION ALL
SELECT trade_no, line_pos, NULL, NULL, (sell_count - coalesce(sum(quantity), 0))::DECIMAL(18, 4)
FROM demand LEFT JOIN served USING (trade_no, line_pos)
GROUP BY trade_no, line_pos, sell_count
HAVING sell_count > coalesce(sum(quantity), 0)
