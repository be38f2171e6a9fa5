-- uses: run_ranges
WITH windows AS (
    SELECT
        run_id,
        generate_subscripts(starts, 1)::INTEGER AS window_no,
        unnest(starts) AS window_start,
        least(window_start + INTERVAL 7 DAY, range_end) AS window_end
    FROM (SELECT *, range(range_start, range_end, INTERVAL 7 DAY) AS starts FROM run_ranges)
)
SELECT windows.*, count(DISTINCT trade_no) AS order_count
FROM windows LEFT JOIN order_docs ON trade_time >= window_start AND trade_time < window_end
GROUP BY ALL
