-- uses: order_versions
WITH states AS (
    SELECT
        *,
        is_delete IS NOT DISTINCT FROM 1 AS deleted,
        version_no - row_number() OVER (
            PARTITION BY trade_no, trade_status, deleted ORDER BY version_no) AS island
    FROM order_versions
)
SELECT
    trade_no,
    min(gmt_modified) AS valid_from,
    lead(valid_from) OVER (PARTITION BY trade_no ORDER BY valid_from) AS valid_to,
    trade_status,
    deleted,
    count(*) AS version_count
FROM states
GROUP BY trade_no, trade_status, deleted, island
