SELECT
    warehouse_name, goods_no, sku_name, pulled_on,
    count(*) AS record_count,
    sum(current_quantity)::DECIMAL(28, 4) AS stock_qty,
    sum(can_use_quantity)::DECIMAL(28, 4) AS available_qty
FROM (FROM stock_records QUALIFY pulled_on = max(pulled_on) OVER (PARTITION BY warehouse_name))
GROUP BY ALL
