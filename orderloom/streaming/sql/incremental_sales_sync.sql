-- uses: current_detail_rows
SELECT
    trade_no, sub_trade_id, shop_name, trade_status, order_time, gmt_modified, goods_no,
    refund_status, sales_qty, share_favourable_after_fee, gross_profit_amount
FROM current_detail_rows
