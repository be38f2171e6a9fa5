-- uses: responses
SELECT
    response_id,
    (place - 1)::INTEGER AS order_pos,
    o ->> 'tradeNo' AS trade_no,
    o ->> 'tradeId' AS trade_id,
    TRY_CAST(regexp_extract(o ->> 'gmtModified', '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1)
        AS TIMESTAMP) AS gmt_modified,
    TRY_CAST(o ->> 'isDelete' AS INTEGER) AS is_delete,
    coalesce(json_array_length(o, '$.goodsDetail'), 0)::INTEGER AS line_count
FROM (
    SELECT response_id, unnest(records) AS o, generate_subscripts(records, 1) AS place
    FROM responses
    WHERE source_table = 'order_pages' AND reason IS NULL)
