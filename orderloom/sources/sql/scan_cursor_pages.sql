-- uses: order_pages_read
SELECT
    fetch_id,
    page_no - 1 AS page_no,
    (place - 1)::INTEGER AS record_pos,
    record ->> 'tradeNo' AS trade_no,
    record ->> 'tradeTime' AS trade_time,
    record ->> 'gmtModified' AS gmt_modified,
    record ->> 'isDelete' AS is_delete
FROM (
    SELECT fetch_id, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM order_pages_read)
