-- uses: current_orders, current_lines
WITH days AS (
    SELECT
        o.shop_name,
        o.trade_time::DATE AS order_date,
        count(DISTINCT trade_no) AS order_count,
        coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_amount
    FROM current_orders AS o LEFT JOIN current_lines USING (trade_no)
    WHERE o.trade_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(if(d.order_date - e.order_date <= 6, e.net_amount, 0))::DECIMAL(28, 4) AS net_7d,
    sum(if(e.order_date >= date_trunc('month', d.order_date), e.net_amount, 0))::DECIMAL(28, 4)
        AS net_month_to_date,
    sum(if(d.order_date - e.order_date = 7, e.net_amount, 0))::DECIMAL(28, 4) AS net_week_before
FROM days AS d
JOIN days AS e ON e.shop_name IS NOT DISTINCT FROM d.shop_name AND e.order_date <= d.order_date
GROUP BY ALL
