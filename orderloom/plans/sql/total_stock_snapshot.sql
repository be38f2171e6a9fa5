-- uses: stock_records_read
SELECT
    goodsNo AS goods_no, goodsName AS goods_name, skuName AS spec_name, skuBarcode AS barcode,
    brandName AS brand_name, currentQuantity AS stock_qty, canUseQuantity AS available_qty,
    costPrice AS cost_price, costValue AS stock_value, TIMESTAMP '2025-06-25 23:00:00' AS updatetime
FROM (
    SELECT
        COLUMNS('Name$|No$|Barcode$'),
        TRY_CAST(if(abs(COLUMNS('Quantity$') % 2) = 0.5,
                    trunc(COLUMNS('Quantity$')), COLUMNS('Quantity$')) AS DECIMAL(18, 0)),
        TRY_CAST(COLUMNS('^cost') AS DECIMAL(18, 2))
    FROM stock_records_read
    WHERE scope = 'total')
