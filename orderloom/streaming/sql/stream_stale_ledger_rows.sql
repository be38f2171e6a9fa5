SELECT DISTINCT
    row_id, doc_id, trade_no, run_at, gmt_modified, trade_status,
    is_delete IS NOT DISTINCT FROM 1 AS deleted
FROM ledger_rows JOIN sync_runs USING (run_id) JOIN order_docs USING (trade_no)
WHERE gmt_modified > run_at AND gmt_modified <= run_at + INTERVAL 7 DAY
