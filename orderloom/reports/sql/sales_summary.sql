-- uses: current_detail_rows
SELECT
    order_time::DATE AS order_date,
    shop_name,
    brand_name,
    sum(sales_qty)::DECIMAL(28, 4) AS ordered_qty,
    sum(line.actual_send_count)::DECIMAL(28, 4) AS shipped_qty,
    sum(line.sell_total)::DECIMAL(28, 4) AS sales_amount,
    sum(net)::DECIMAL(28, 4) AS net_amount,
    sum(gross_profit_amount)::DECIMAL(28, 4) AS profit,
    profit / nullif(sum(net) FILTER (gross_profit_amount IS NOT NULL), 0) AS margin
FROM current_detail_rows
WHERE order_date BETWEEN DATE '2025-05-26' AND DATE '2025-06-25'
GROUP BY order_date, shop_name, brand_name
