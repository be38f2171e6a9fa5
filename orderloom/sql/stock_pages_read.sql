-- uses: responses, active_warehouses
-- One walk per scope: over all responses, over the totals and over the active warehouses.
WITH RECURSIVE scoped AS (
    SELECT *, unnest(['all', CASE
        WHEN feed = 'total' THEN 'total'
        WHEN feed = 'warehouse' AND warehouse_code IN (
            SELECT nullif(warehouse_code, '') FROM active_warehouses) THEN 'active'
    END]) AS scope
    FROM responses
    WHERE source_table = 'stock_pages' AND reason IS NULL
), good AS (
    SELECT scope, fetch_id, page_index, records, len(records) < page_size AS is_short
    FROM scoped
    QUALIFY row_number() OVER (PARTITION BY scope, fetch_id, page_index ORDER BY response_id) = 1
), walk AS (
    SELECT * FROM good WHERE page_index = 0
    UNION ALL
    SELECT good.*
    FROM walk JOIN good USING (scope, fetch_id)
    WHERE good.page_index = walk.page_index + 1 AND NOT walk.is_short
)
SELECT * FROM walk
