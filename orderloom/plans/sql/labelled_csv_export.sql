-- uses: current_lines
SELECT
    nullif(COLUMNS('^(trade_no|trade_id|online_trade_no|shop_name|shop_code)$'), ''),
    trade_time AS order_time,
    nullif(COLUMNS('^(sub_trade_id|goods_no|goods_name|trade_goods_name)$'), ''),
    sell_total AS sales_amount
FROM current_lines
