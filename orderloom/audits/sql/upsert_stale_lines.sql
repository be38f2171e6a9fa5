SELECT
    trade_no, sub_trade_id, row_id, run_id, goods_no,
    max(run_id) OVER (PARTITION BY trade_no) AS latest_run_id
FROM ledger_rows
WHERE COLUMNS('^trade_no$|^sub_trade_id$') NOT IN ('', 'nan', 'None', 'NaT', '\N')
QUALIFY run_id < latest_run_id AND row_number() OVER (
    PARTITION BY trade_no, sub_trade_id ORDER BY run_id DESC, row_id DESC) = 1
