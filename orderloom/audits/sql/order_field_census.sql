-- uses: responses
WITH order_records AS (
    SELECT unnest(records) AS record
    FROM responses WHERE source_table = 'order_pages' AND reason IS NULL
), all_records AS (
    SELECT *, count(*) OVER (PARTITION BY level) AS records
    FROM (SELECT 'order' AS level, record FROM order_records
          UNION ALL
          SELECT 'line', unnest(json_extract(record, '$.goodsDetail[*]')) FROM order_records)
), fields AS (
    SELECT
        level,
        records,
        unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS kind,
        unnest(json_extract_string(record, '$.*')) AS text
    FROM all_records
)
SELECT
    level,
    field_name,
    count(*) AS present,
    max(records) - count(*) AS absent,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind = 'VARCHAR') AS text_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind = 'BOOLEAN') AS boolean_values,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested_values,
    count(*) FILTER (text = '') AS empty_texts
FROM fields
GROUP BY ALL
