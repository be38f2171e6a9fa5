-- uses: latest_pull
WITH in_lots AS (
    SELECT
        struct_pack(warehouse_name, goods_no, spec_name) AS sku,
        sum(coalesce(TRY_CAST(stock_qty::VARCHAR AS DECIMAL(18, 4)), 0))::DECIMAL(28, 4) AS lot_qty
    FROM lot_records GROUP BY ALL
), held AS (
    SELECT
        struct_pack(warehouse_name, goods_no, spec_name := sku_name) AS sku,
        sum(coalesce(current_quantity, 0))::DECIMAL(28, 4) AS stock_qty
    FROM latest_pull GROUP BY ALL
)
SELECT
    unnest(sku),
    lot_qty,
    stock_qty,
    (coalesce(lot_qty, 0) - coalesce(stock_qty, 0))::DECIMAL(28, 4) AS difference
FROM in_lots FULL JOIN held USING (sku)
WHERE difference <> 0
