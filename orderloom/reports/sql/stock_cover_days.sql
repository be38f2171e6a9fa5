-- uses: current_lines, latest_pull
WITH sales AS (
    SELECT shipping_warehouse AS warehouse_name, goods_no, sum(sell_count) AS sold
    FROM current_lines
    WHERE sell_count > 0 AND trade_time::DATE BETWEEN DATE '2025-05-26' AND DATE '2025-06-25'
    GROUP BY ALL
), stock AS (
    SELECT
        warehouse_name,
        goods_no,
        sum(can_use_quantity) AS available,
        sum(list_sum([purchasing_quantity, allocate_quantity, sales_return_quantity])) AS inbound
    FROM latest_pull GROUP BY ALL
)
SELECT
    warehouse_name,
    goods_no,
    coalesce(sold, 0)::DECIMAL(28, 4) AS sold_qty,
    coalesce(available, 0)::DECIMAL(28, 4) AS available_qty,
    coalesce(inbound, 0)::DECIMAL(28, 4) AS inbound_qty,
    31 * available_qty / sold AS cover_days,
    greatest(sold_qty - available_qty - inbound_qty, 0)::DECIMAL(28, 4) AS reorder_qty
FROM sales FULL JOIN stock USING (warehouse_name, goods_no)
WHERE warehouse_name <> '' AND goods_no <> ''
