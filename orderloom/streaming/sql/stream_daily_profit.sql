-- uses: current_orders, current_lines
SELECT
    o.trade_time::DATE AS order_date,
    o.shop_name,
    count(DISTINCT trade_no) AS order_count,
    count(line_pos) AS line_count,
    count(line_profit) AS costed_lines,
    coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_amount,
    sum(line_profit)::DECIMAL(28, 4) AS profit
FROM current_orders AS o LEFT JOIN current_lines USING (trade_no)
GROUP BY ALL
