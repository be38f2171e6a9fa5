-- uses: latest_pull
SELECT
    warehouse_name,
    brand_name,
    CASE WHEN age <= 30 THEN '0-30'
         WHEN age <= 90 THEN '31-90'
         WHEN age <= 180 THEN '91-180'
         WHEN age > 180 THEN 'over_180'
         ELSE 'unknown'
    END AS age_band,
    count(*) AS record_count,
    sum(current_quantity)::DECIMAL(28, 4) AS stock_qty,
    coalesce(sum(cost_value), 0)::DECIMAL(28, 4) AS stock_value,
    coalesce(sum(cost_value) FILTER (field5 = 0), 0)::DECIMAL(28, 4) AS idle_value
FROM (
    SELECT *, pulled_on - TRY_CAST(
        regexp_extract(last_stock_in_time, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1)
        AS TIMESTAMP)::DATE AS age
    FROM latest_pull
    WHERE current_quantity > 0)
GROUP BY ALL
