-- uses: stock_pages_read
SELECT
    fetch_id,
    page_index AS page_no,
    (place - 1)::INTEGER AS record_pos,
    record ->> 'warehouseName' AS warehouse_name,
    record ->> 'goodsNo' AS goods_no,
    record ->> 'skuName' AS sku_name,
    record ->> 'skuBarcode' AS sku_barcode
FROM (
    SELECT fetch_id, page_index, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM stock_pages_read
    WHERE scope = 'all')
