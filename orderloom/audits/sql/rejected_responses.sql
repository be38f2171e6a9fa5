-- uses: responses
SELECT
    source_table, response_id, fetch_id, reason, code, sub_code,
    bool_or(reason IS NULL) OVER (PARTITION BY source_table, fetch_id, scroll_id, page_index)
        AS recovered
FROM responses
QUALIFY reason IS NOT NULL
