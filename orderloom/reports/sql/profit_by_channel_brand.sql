-- uses: current_lines
SELECT
    ['shop_brand', 'shop', 'brand', 'total'][grouping(shop_name, brand_name) + 1] AS level,
    shop_name,
    brand_name,
    count(DISTINCT trade_no) AS order_count,
    count(*) AS line_count,
    count(*) FILTER (line_profit < 0) AS loss_lines,
    sum(sell_count)::DECIMAL(28, 4) AS sales_qty,
    sum(sell_total)::DECIMAL(28, 4) AS sales_amount,
    sum(net)::DECIMAL(28, 4) AS net_amount,
    sum(line_profit)::DECIMAL(28, 4) AS profit,
    profit / nullif(sum(net) FILTER (line_profit IS NOT NULL), 0) AS margin
FROM current_lines
GROUP BY CUBE (shop_name, brand_name)
HAVING count(*) > 0
