-- uses: stock_records_read, latest_pull
WITH reported AS (
    SELECT
        {goods_no: goodsNo, sku_name: skuName} AS sku,
        sum(coalesce(TRY_CAST(currentQuantity AS DECIMAL(18, 4)), 0))::DECIMAL(28, 4) AS feed_qty
    FROM stock_records_read WHERE scope = 'total' GROUP BY ALL
), held AS (
    SELECT
        {goods_no: if(goods_no IN ('', 'nan', 'None', 'NaT', '\N'), NULL, goods_no),
         sku_name: if(sku_name IN ('', 'nan', 'None', 'NaT', '\N'), NULL, sku_name)} AS sku,
        sum(coalesce(current_quantity, 0))::DECIMAL(28, 4) AS warehouse_qty,
        count(DISTINCT warehouse_name) AS warehouses
    FROM latest_pull GROUP BY ALL
)
SELECT
    unnest(sku),
    feed_qty,
    warehouse_qty,
    coalesce(warehouses, 0) AS warehouse_count,
    (coalesce(feed_qty, 0) - coalesce(warehouse_qty, 0))::DECIMAL(28, 4) AS difference
FROM reported FULL JOIN held USING (sku)
