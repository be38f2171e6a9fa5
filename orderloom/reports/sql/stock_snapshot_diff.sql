WITH pulls AS (
    SELECT pulled_on, lead(pulled_on) OVER (ORDER BY pulled_on) AS next_pull
    FROM stock_records GROUP BY pulled_on
), stock AS (
    SELECT
        pulled_on,
        struct_pack(warehouse_name, goods_no, sku_name) AS sku,
        coalesce(sum(current_quantity), 0)::DECIMAL(28, 4) AS qty,
        coalesce(sum(cost_value), 0)::DECIMAL(28, 4) AS value
    FROM stock_records GROUP BY ALL
), earlier AS (
    SELECT next_pull AS pulled_on, sku, qty, value FROM stock JOIN pulls USING (pulled_on)
)
SELECT
    pulled_on,
    unnest(sku),
    CASE WHEN earlier.qty IS NULL THEN 'added'
         WHEN later.qty IS NULL THEN 'removed'
         ELSE 'changed'
    END AS change_type,
    earlier.qty AS old_qty,
    later.qty AS new_qty,
    earlier.value AS old_value,
    later.value AS new_value
FROM earlier FULL JOIN stock AS later USING (pulled_on, sku)
WHERE pulled_on IN (SELECT next_pull FROM pulls)
    AND (old_qty IS DISTINCT FROM new_qty OR old_value IS DISTINCT FROM new_value)
