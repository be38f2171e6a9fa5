-- uses: current_orders, current_lines
WITH windows AS (
    SELECT
        range AS window_start,
        least(range + INTERVAL 7 DAY, TIMESTAMP '2025-06-26') AS window_end
    FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-06-26', INTERVAL 7 DAY)
)
SELECT
    window_start,
    window_end,
    count(DISTINCT o.trade_no) AS order_count,
    count(o.trade_no) AS row_count,
    sum(net)::DECIMAL(28, 4) AS net_amount
FROM windows
LEFT JOIN current_orders AS o ON o.trade_time >= window_start AND o.trade_time < window_end
LEFT JOIN current_lines AS l ON l.trade_no = o.trade_no
GROUP BY ALL
