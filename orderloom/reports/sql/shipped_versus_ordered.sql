-- uses: current_lines
SELECT
    shipping_warehouse AS display_warehouse_name,
    goods_no,
    sum(sell_count)::DECIMAL(28, 4) AS ordered_qty,
    sum(sent)::DECIMAL(28, 4) AS shipped_qty,
    count(*) FILTER (sent < sell_count) AS short_lines,
    sum(greatest(sell_count - sent, 0))::DECIMAL(28, 4) AS short_qty,
    1 - short_qty / ordered_qty AS fill_rate
FROM (SELECT *, coalesce(actual_send_count, 0)::DECIMAL(28, 4) AS sent FROM current_lines)
WHERE sell_count > 0
GROUP BY shipping_warehouse, goods_no
