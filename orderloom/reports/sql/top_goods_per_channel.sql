-- uses: current_lines
SELECT
    shop_name,
    (row_number() OVER (PARTITION BY shop_name ORDER BY net_amount DESC, goods_no))::INTEGER
        AS place,
    * EXCLUDE (shop_name)
FROM (
    SELECT
        shop_name,
        goods_no,
        coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_amount,
        coalesce(sum(sell_count), 0)::DECIMAL(28, 4) AS sales_qty,
        count(DISTINCT trade_no) AS order_count
    FROM current_lines
    WHERE goods_no <> '' AND trade_time::DATE BETWEEN DATE '2025-05-26' AND DATE '2025-06-25'
    GROUP BY ALL)
QUALIFY place <= 10
