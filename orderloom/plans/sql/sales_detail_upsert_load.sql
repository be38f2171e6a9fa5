-- uses: detail_rows
SELECT
    trade_no, sub_trade_id, trade_status, gmt_modified, goods_no, refund_status, sales_qty,
    share_favourable_after_fee, gross_profit_amount, landed_at::DATE AS data_date
FROM detail_rows
WHERE is_delete IS DISTINCT FROM 1
QUALIFY row_number() OVER (
    PARTITION BY trade_no, sub_trade_id ORDER BY landed_at DESC, doc_id DESC, line_pos DESC) = 1
