-- uses: ledger_values
-- Rebuilds the table as it stands before each run, and compares it with that run's batch.
WITH runs AS (
    SELECT run_id, count(*) AS loaded_rows, count(DISTINCT trade_no) AS distinct_keys
    FROM ledger_values GROUP BY ALL
), standing AS (
    SELECT runs.run_id, l.trade_no
    FROM runs JOIN ledger_values AS l ON l.run_id < runs.run_id
    QUALIFY trade_no IS NULL OR l.run_id = max(l.run_id) OVER (PARTITION BY runs.run_id, trade_no)
), compared AS (
    SELECT
        run_id,
        count(DISTINCT batch.trade_no) AS known,
        count(batch.trade_no) AS replaced,
        count(*) - count(batch.trade_no) AS untouched
    FROM standing
    LEFT JOIN (SELECT DISTINCT run_id, trade_no FROM ledger_values) AS batch
        USING (run_id, trade_no)
    GROUP BY ALL
)
SELECT
    runs.*,
    distinct_keys - coalesce(known, 0) AS new_keys,
    coalesce(replaced, 0) AS replaced_rows,
    coalesce(untouched, 0) AS untouched_rows,
    untouched_rows + loaded_rows AS rows_after
FROM runs LEFT JOIN compared USING (run_id)
