-- uses: current_lines
SELECT
    brand_name,
    count(*) FILTER (NOT sold) AS gift_lines,
    (sum(cost) FILTER (NOT sold))::DECIMAL(28, 4) AS gift_cost,
    count(*) FILTER (sold) AS line_count,
    (sum(sell_count) FILTER (sold))::DECIMAL(28, 4) AS sales_qty,
    (sum(net) FILTER (sold))::DECIMAL(28, 4) AS net_amount,
    (sum(line_profit) FILTER (sold))::DECIMAL(28, 4) AS profit,
    profit / nullif(sum(net) FILTER (sold AND line_profit IS NOT NULL), 0) AS margin
FROM (SELECT *, is_gift IS DISTINCT FROM '1' AS sold FROM current_lines)
GROUP BY brand_name
