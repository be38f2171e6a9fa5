-- uses: current_orders
SELECT
    * EXCLUDE (line, source_trade_no),
    line.*,
    coalesce(line.share_favourable_after_fee, line.divide_sell_total, line.sell_total) AS net,
    net::DECIMAL(28, 4) - line.cost AS line_profit,
    coalesce(nullif(line.inventory_warehouse_name, ''), warehouse_name) AS shipping_warehouse
FROM (
    SELECT
        * EXCLUDE (goods_detail),
        unnest(goods_detail) AS line,
        (generate_subscripts(goods_detail, 1) - 1)::INTEGER AS line_pos
    FROM current_orders)
