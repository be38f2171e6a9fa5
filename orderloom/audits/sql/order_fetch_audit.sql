-- uses: responses, order_pages_read
WITH landed AS (
    SELECT fetch_id, count(*) AS responses, count(reason) AS failed_responses
    FROM responses WHERE source_table = 'order_pages' GROUP BY ALL
), walked AS (
    SELECT
        fetch_id,
        count(*) AS pages,
        sum(len(records)) AS orders,
        arg_max(CASE WHEN len(records) = 0 THEN 'empty_page'
                     WHEN next_cursor = '' THEN 'no_cursor'
                     WHEN list_contains(visited, next_cursor) THEN 'loop'
                     ELSE 'broken' END, page_no) AS ending
    FROM order_pages_read GROUP BY ALL
)
SELECT
    landed.*,
    coalesce(pages, 0) AS pages_read,
    coalesce(orders, 0)::BIGINT AS orders_read,
    coalesce(ending, 'broken') AS end_state,
    end_state IN ('empty_page', 'no_cursor') AS complete
FROM landed LEFT JOIN walked USING (fetch_id)
