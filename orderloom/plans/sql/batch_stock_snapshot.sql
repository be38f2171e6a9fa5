SELECT
    warehouse_name, batch_no, goods_no, goods_name, spec_name, barcode, brand_name, total_stock_qty,
    stock_qty, available_qty, production_date, expiry_date, shelf_life, shelf_life_unit,
    remaining::DECIMAL(18, 0) AS days_left,
    if(life > 0, sign(remaining) * ((20000 * abs(remaining) + life) // (2 * life)) * 0.01,
       NULL)::DECIMAL(18, 2) AS days_left_pct,
    category,
    TIMESTAMP '2025-06-25 23:00:00' AS updatetime
FROM (
    SELECT
        if(COLUMNS('_name$|_no$|barcode|_unit$|category') IN ('', 'nan', 'None', 'NaT', '\N'),
           NULL, COLUMNS('_name$|_no$|barcode|_unit$|category')),
        TRY_CAST(round_even(COLUMNS('_qty$|_life$'), 0) AS DECIMAL(18, 0)),
        production_date,
        expiry_date,
        expiry_date - DATE '2025-06-25' AS remaining,
        expiry_date - production_date AS life
    FROM lot_records)
