-- uses: latest_pull
WITH prices AS (
    SELECT warehouse_name, goods_no, sku_name AS spec_name, max(cost_price) AS unit_cost
    FROM latest_pull GROUP BY ALL
)
SELECT
    warehouse_name,
    category,
    CASE WHEN days_left < 0 THEN 'expired'
         WHEN days_left <= 30 THEN '0-30'
         WHEN days_left <= 90 THEN '31-90'
         WHEN days_left <= 180 THEN '91-180'
         WHEN days_left > 180 THEN 'over_180'
         ELSE 'unknown'
    END AS expiry_band,
    count(*) AS lot_count,
    count(*) - count(unit_cost) AS unpriced_lots,
    sum(stock_qty) AS stock_qty,
    sum(stock_qty * unit_cost) AS stock_cost
FROM (SELECT *, expiry_date - DATE '2025-06-25' AS days_left FROM lot_records)
LEFT JOIN prices USING (warehouse_name, goods_no, spec_name)
WHERE isfinite(stock_qty) AND stock_qty > 0
GROUP BY ALL
