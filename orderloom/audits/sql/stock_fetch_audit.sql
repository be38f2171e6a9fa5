-- uses: responses, stock_pages_read
WITH landed AS (
    SELECT fetch_id, count(*) AS responses, count(reason) AS failed_responses
    FROM responses WHERE source_table = 'stock_pages' GROUP BY ALL
), walked AS (
    SELECT fetch_id, count(*) AS pages, sum(len(records)) AS records, bool_or(is_short) AS ended
    FROM stock_pages_read WHERE scope = 'all' GROUP BY ALL
)
SELECT
    landed.*,
    coalesce(pages, 0) AS pages_read,
    coalesce(records, 0)::BIGINT AS records_read,
    responses - failed_responses - pages_read AS unused_responses,
    coalesce(ended, false) AS complete
FROM landed LEFT JOIN walked USING (fetch_id)
