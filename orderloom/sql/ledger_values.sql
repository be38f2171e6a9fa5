-- The ledger without null marks, and with its readable numbers and times at full precision.
SELECT
    row_id,
    run_id,
    if(COLUMNS('_no$|^sub_|_name$|_status$|_memo$') IN ('', 'nan', 'None', 'NaT', '\N'),
       NULL, COLUMNS('_no$|^sub_|_name$|_status$|_memo$')),
    TRY_CAST(regexp_extract(COLUMNS('^sales_|^cost_'), '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1)
        AS DECIMAL(36, 16)),
    TRY_CAST(regexp_extract(order_time, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1)
        AS TIMESTAMP) AS order_time
FROM ledger_rows
