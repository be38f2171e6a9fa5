-- uses: order_pages_read
WITH orders_read AS (
    SELECT fetch_id, page_no, unnest(records) AS o, generate_subscripts(records, 1) AS order_pos
    FROM order_pages_read
), flat AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS l, generate_subscripts(lines, 1) - 1 AS line_pos
    FROM (SELECT *, if(json_array_length(o, '$.goodsDetail') > 0,
                       json_extract(o, '$.goodsDetail[*]'), [NULL]) AS lines
          FROM orders_read)
), cells AS (
    SELECT
        (fetch_id, page_no, order_pos, line_pos) AS place,
        o ->> 'tradeNo' AS text_trade_no,
        if(regexp_full_match(coalesce(l ->> 'subTradeId', ''), '[\s\x0B\x85\pZ]*'),
           concat(o ->> 'tradeNo', '_', l ->> 'goodsNo', '_', line_pos),
           l ->> 'subTradeId') AS text_sub_trade_id,
        o ->> 'tradeId' AS text_trade_id,
        coalesce(nullif(o ->> 'shopcode', ''), o ->> 'shopCode') AS text_shop_code,
        l ->> 'goodsNo' AS text_goods_no,
        l ->> 'goodsName' AS text_goods_name,
        o ->> 'tradeTime' AS trade_time,
        o ->> 'isDelete' AS number_deleted,
        o ->> 'tradeStatus' AS number_status,
        l ->> 'sellCount' AS number_count,
        l ->> 'shareFavourableAfterFee' AS number_after_fee,
        l ->> 'divideSellTotal' AS number_divided,
        l ->> 'sellTotal' AS number_total,
        l ->> 'cost' AS number_cost
    FROM flat
), typed AS (
    SELECT
        place,
        if(COLUMNS('^text_') IN ('', 'nan', 'None', 'NaT', '\N'), NULL, COLUMNS('^text_')),
        TRY_CAST(regexp_extract(COLUMNS('^number_'), '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 4)),
        TRY_CAST(regexp_extract(trade_time, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1)
            AS TIMESTAMP) AS order_time
    FROM cells
)
SELECT
    text_trade_no AS trade_no,
    text_sub_trade_id AS sub_trade_id,
    text_trade_id AS trade_id,
    text_shop_code AS shop_code,
    TRY_CAST(number_status AS INTEGER) AS trade_status,
    order_time,
    text_goods_no AS goods_no,
    text_goods_name AS goods_name,
    number_count AS sales_qty,
    coalesce(number_after_fee, number_divided, number_total) AS share_favourable_after_fee,
    TRY_CAST(share_favourable_after_fee::DECIMAL(28, 4) - number_cost AS DECIMAL(18, 4))
        AS gross_profit_amount
FROM typed
WHERE number_deleted IS DISTINCT FROM 1 AND trade_no IS NOT NULL AND sub_trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_no, sub_trade_id ORDER BY place) = 1
