-- The responses of both feeds, with why each is bad, if it is.
SELECT
    *,
    TRY_CAST(document ->> 'code' AS INTEGER) AS code,
    document ->> 'subCode' AS sub_code,
    CASE WHEN body IS NULL THEN 'no_body'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
         WHEN code IS DISTINCT FROM 200 THEN 'bad_code'
         WHEN source_table = 'order_pages' AND sub_code <> '' THEN 'sub_code'
    END AS reason,
    coalesce(if(source_table = 'order_pages',
                json_extract(document, '$.result.data.trades[*]'),
                json_extract(document, '$.result.data[*]')), []) AS records,
    coalesce(document ->> '$.result.data.scrollId', '') AS next_cursor
FROM (
    SELECT *, TRY_CAST(body AS JSON) AS document
    FROM (SELECT 'order_pages' AS source_table, * FROM order_pages
          UNION ALL BY NAME
          SELECT 'stock_pages' AS source_table, * FROM stock_pages))
