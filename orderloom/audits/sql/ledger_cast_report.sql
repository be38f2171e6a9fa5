WITH cells AS (
    SELECT
        run_id,
        column_name,
        CASE WHEN coalesce(text, '') IN ('', 'nan', 'None', 'NaT', '\N') THEN 'missing'
             WHEN column_name = 'order_time' THEN
                 if(regexp_full_match(text, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
                        AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL, 'converted', 'unreadable')
             WHEN NOT regexp_full_match(text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                 THEN 'unreadable'
             WHEN TRY_CAST(text AS DECIMAL(18, 4)) IS NULL THEN 'overflowing'
             ELSE 'converted'
        END AS outcome
    FROM ledger_rows UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (order_time, sales_qty, sales_price, sales_amount, cost_amount))
)
SELECT
    run_id,
    column_name,
    count(*) FILTER (outcome = 'converted') AS converted,
    count(*) FILTER (outcome = 'missing') AS missing,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'overflowing') AS overflowing
FROM cells
GROUP BY ALL
