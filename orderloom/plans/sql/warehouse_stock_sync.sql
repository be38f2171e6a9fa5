-- uses: stock_records_read, active_warehouses
SELECT
    warehouseName AS warehouse_name, brandName AS brand_name, goodsNo AS goods_no,
    goodsName AS goods_name, skuName AS spec_name, canUseQuantity AS available_qty,
    costPrice AS cost_price, costValue AS stock_value, currentQuantity AS stock_qty,
    unitName AS unit_name, distrubuteQuantity AS channel_reserved_qty,
    purchasingQuantity AS purchase_transit_qty, allocateQuantity AS transfer_transit_qty,
    salesReturnQuantity AS return_transit_qty, weekQuantity AS sales_qty_7d,
    threedayQuantity AS sales_qty_30d, field5 AS sales_qty_90d,
    lastStockInTime AS last_stock_in_time, skuBarcode AS barcode, price6 AS price_with_tax,
    price7 AS price_without_tax, DATE '2025-06-25' AS data_date
FROM (
    SELECT
        COLUMNS('Name$|No$|Barcode$|Time$'),
        TRY_CAST(COLUMNS('Quantity$|^cost|\d$') AS DECIMAL(18, 4))
    FROM stock_records_read
    WHERE scope = 'active')
