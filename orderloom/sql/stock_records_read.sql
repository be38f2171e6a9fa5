-- uses: stock_pages_read
-- The records read from the stock feeds, without null marks and with numbers at full precision.
SELECT
    scope,
    if(COLUMNS('Name$|No$|Barcode$|Time$') IN ('', 'nan', 'None', 'NaT', '\N'),
       NULL, COLUMNS('Name$|No$|Barcode$|Time$')),
    TRY_CAST(regexp_extract(COLUMNS('Quantity$|^cost|\d$'),
                            '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DECIMAL(36, 16))
FROM (
    SELECT scope, unnest(json_transform(record, '{
        "warehouseName": "TEXT", "brandName": "TEXT", "goodsNo": "TEXT", "goodsName": "TEXT",
        "skuName": "TEXT", "unitName": "TEXT", "skuBarcode": "TEXT", "lastStockInTime": "TEXT",
        "currentQuantity": "TEXT", "canUseQuantity": "TEXT", "costPrice": "TEXT",
        "costValue": "TEXT", "distrubuteQuantity": "TEXT", "purchasingQuantity": "TEXT",
        "allocateQuantity": "TEXT", "salesReturnQuantity": "TEXT", "weekQuantity": "TEXT",
        "threedayQuantity": "TEXT", "field5": "TEXT", "price6": "TEXT", "price7": "TEXT"}'))
    FROM (SELECT scope, unnest(records) AS record FROM stock_pages_read))
