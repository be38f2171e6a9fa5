WITH RECURSIVE placed AS (
    SELECT trade_time FROM order_docs
    WHERE trade_time >= TIMESTAMP '2025-05-26' AND trade_time < TIMESTAMP '2025-06-26'
), row_cap AS (
    SELECT greatest(1, least(500000, ceil(count(*) / 50))) FROM placed
), tree AS (
    SELECT
        range AS window_start,
        least(range + INTERVAL 7 DAY, TIMESTAMP '2025-06-26') AS window_end,
        0 AS depth
    FROM range(TIMESTAMP '2025-05-26', TIMESTAMP '2025-06-26', INTERVAL 7 DAY)
    UNION ALL
    SELECT unnest([window_start, middle]), unnest([middle, window_end]), depth + 1
    FROM (SELECT *, make_timestamp((epoch_us(window_start) + epoch_us(window_end)) // 2) AS middle
          FROM tree)
    WHERE middle - window_start >= INTERVAL 1 HOUR AND (FROM row_cap) <= (
        SELECT count(*) FROM placed WHERE trade_time >= window_start AND trade_time < window_end)
), leaves AS (
    SELECT * FROM tree QUALIFY depth = max(depth) OVER (PARTITION BY window_start)
)
SELECT leaves.*, count(trade_time) AS row_count, count(trade_time) >= (FROM row_cap) AS oversized
FROM leaves LEFT JOIN placed ON trade_time >= window_start AND trade_time < window_end
GROUP BY window_start, window_end, depth
