-- uses: ledger_values, run_ranges
-- A row stays if it lies in its own run's window and in that of no later run.
WITH runs AS (SELECT * FROM run_ranges WHERE job_name = 'order_ledger')
SELECT
    trade_no, sub_trade_id, order_time, shop_name, warehouse_name, goods_no, goods_name,
    TRY_CAST(if(abs(sales_qty % 2) = 0.5, trunc(sales_qty), sales_qty) AS DECIMAL(18, 0))
        AS sales_qty,
    TRY_CAST(COLUMNS('_price$|_amount$') AS DECIMAL(18, 2)),
    refund_status, line_memo, run_at AS updatetime
FROM ledger_values AS l JOIN runs USING (run_id)
WHERE order_time >= range_start AND order_time < range_end AND NOT EXISTS (
    FROM runs AS later
    WHERE later.run_id > l.run_id
        AND l.order_time >= later.range_start AND l.order_time < later.range_end)
