-- uses: detail_rows, current_orders
SELECT *
FROM detail_rows
WHERE doc_id IN (SELECT doc_id FROM current_orders)
QUALIFY row_number() OVER (PARTITION BY trade_no, sub_trade_id ORDER BY line_pos) = 1
