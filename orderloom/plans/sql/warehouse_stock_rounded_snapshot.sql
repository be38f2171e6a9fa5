-- uses: latest_pull
SELECT
    warehouse_name, brand_name, goods_no, goods_name, sku_name AS spec_name,
    can_use_quantity AS available_qty, cost_price, cost_value AS stock_value,
    current_quantity AS stock_qty, unit_name, distrubute_quantity AS channel_reserved_qty,
    purchasing_quantity AS purchase_transit_qty, allocate_quantity AS transfer_transit_qty,
    sales_return_quantity AS return_transit_qty, week_quantity AS sales_qty_7d,
    threeday_quantity AS sales_qty_30d, field5 AS sales_qty_90d, last_stock_in_time,
    sku_barcode AS barcode, price6 AS price_with_tax, price7 AS price_without_tax,
    TIMESTAMP '2025-06-25 23:00:00' AS updatetime
FROM (
    SELECT
        if(COLUMNS('_name$|_no$|barcode$|_time$') IN ('', 'nan', 'None', 'NaT', '\N'),
           NULL, COLUMNS('_name$|_no$|barcode$|_time$')),
        if(abs(COLUMNS('quantity$|5$') % 2) = 0.5,
           trunc(COLUMNS('quantity$|5$')), COLUMNS('quantity$|5$'))::DECIMAL(18, 0),
        COLUMNS('^cost|^price')::DECIMAL(18, 2)
    FROM latest_pull)
