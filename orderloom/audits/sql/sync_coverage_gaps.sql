-- uses: current_orders, run_ranges
SELECT
    job_name,
    trade_time::DATE AS order_date,
    count(*) AS missed_orders,
    min(trade_time) AS first_missed,
    max(trade_time) AS last_missed
FROM (
    SELECT trade_time, unnest((SELECT list(DISTINCT job_name) FROM sync_runs)) AS job_name
    FROM current_orders) AS o
WHERE trade_time IS NOT NULL AND NOT EXISTS (
    FROM run_ranges AS r
    WHERE r.job_name = o.job_name
        AND trade_time >= range_start AND trade_time < range_end AND trade_time <= run_at)
GROUP BY ALL
