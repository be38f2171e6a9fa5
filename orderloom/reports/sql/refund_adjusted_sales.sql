-- uses: current_lines
SELECT
    date_trunc('month', trade_time)::DATE AS order_month,
    shop_name,
    count(*) AS line_count,
    coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_amount,
    count(*) FILTER (refund_status = '2') AS refunded_lines,
    coalesce(sum(net) FILTER (refund_status = '2'), 0)::DECIMAL(28, 4) AS refunded_amount,
    (net_amount - refunded_amount)::DECIMAL(28, 4) AS adjusted_amount,
    refunded_amount / nullif(net_amount, 0) AS refund_rate
FROM current_lines
GROUP BY order_month, shop_name
