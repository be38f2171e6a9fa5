-- uses: current_orders, current_lines
SELECT
    *,
    (line_profit - api_gross_profit)::DECIMAL(28, 4) AS difference,
    CASE WHEN difference IS NULL OR unknown_lines > 0 THEN 'incomplete'
         WHEN abs(difference) <= 0.01 THEN 'match'
         ELSE 'mismatch'
    END AS verdict
FROM (
    SELECT
        trade_no,
        count(line_pos) AS line_count,
        count(line_pos) FILTER (l.line_profit IS NULL) AS unknown_lines,
        sum(l.line_profit)::DECIMAL(28, 4) AS line_profit,
        o.gross_profit AS api_gross_profit
    FROM current_orders AS o LEFT JOIN current_lines AS l USING (trade_no)
    GROUP BY ALL)
