-- uses: ledger_values, newest_docs
WITH exported AS (
    SELECT
        trade_no,
        run_id,
        count(*) AS ledger_lines,
        sum(coalesce(TRY_CAST(sales_amount AS DECIMAL(18, 4)), 0))::DECIMAL(28, 4) AS ledger_amount
    FROM ledger_values
    WHERE trade_no IS NOT NULL
    GROUP BY trade_no, run_id
    QUALIFY run_id = max(run_id) OVER (PARTITION BY trade_no)
), documented AS (
    SELECT
        trade_no,
        is_delete,
        coalesce(len(goods_detail), 0) AS doc_lines,
        coalesce(list_sum([l.sell_total FOR l IN goods_detail]), 0)::DECIMAL(28, 4) AS doc_amount
    FROM newest_docs
)
SELECT
    exported.*,
    doc_lines,
    doc_amount,
    CASE WHEN doc_lines IS NULL THEN 'unknown'
         WHEN is_delete = 1 THEN 'deleted'
         WHEN ledger_lines <> doc_lines THEN 'lines_differ'
         WHEN abs(ledger_amount - doc_amount) > 0.01 THEN 'amount_differs'
         ELSE 'match'
    END AS verdict
FROM exported LEFT JOIN documented USING (trade_no)
