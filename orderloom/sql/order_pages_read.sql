-- uses: responses
WITH RECURSIVE good AS (
    SELECT fetch_id, scroll_id, records, next_cursor
    FROM responses
    WHERE source_table = 'order_pages' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, scroll_id ORDER BY response_id) = 1
), walk AS (
    SELECT *, [scroll_id] AS visited FROM good WHERE scroll_id = ''
    UNION ALL
    SELECT good.*, list_append(walk.visited, good.scroll_id)
    FROM walk JOIN good ON good.fetch_id = walk.fetch_id AND good.scroll_id = walk.next_cursor
    WHERE len(walk.records) > 0 AND NOT list_contains(walk.visited, good.scroll_id)
)
SELECT *, len(visited) AS page_no FROM walk
