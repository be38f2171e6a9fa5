-- uses: current_lines
SELECT
    trade_no, line_pos, trade_status, trade_time AS order_time, shop_name, goods_no,
    sell_count AS sales_qty, net AS net_amount
FROM current_lines
WHERE trade_status IN (SELECT trade_status FROM trade_statuses WHERE is_valid)
