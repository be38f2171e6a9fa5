SELECT
    min(row_id) AS row_id,
    run_id,
    arg_min(trade_no, row_id) AS trade_no,
    arg_min(sub_trade_id, row_id) AS sub_trade_id,
    arg_min_null(sales_amount, row_id) AS sales_amount,
    count(*) AS copies,
    count(DISTINCT (trade_no, sub_trade_id)) AS spellings
FROM ledger_rows AS l
WHERE NOT regexp_full_match(
    COLUMNS('^trade_no$|^sub_trade_id$'), '[\s\x0B\x85\pZ]*|nan|None|NaT|\\N')
GROUP BY run_id, lower(strip_accents(l.trade_no)), lower(strip_accents(l.sub_trade_id))
