-- uses: ledger_values
SELECT
    row_id, run_id, trade_no, sub_trade_id, goods_no,
    TRY_CAST(sales_amount AS DECIMAL(18, 4)) AS sales_amount, refund_status
FROM ledger_values
QUALIFY trade_no IS NULL OR run_id = max(run_id) OVER (PARTITION BY trade_no)
