-- uses: current_detail_rows
-- Decimals would be divided as doubles, so the quotients are rounded in whole numbers.
SELECT
    trade_no, trade_id, online_order_no, source_trade_no, online_trade_no, shop_name, shop_id,
    shop_code, logistics_name, logistics_no, warehouse_name, display_warehouse_name, customer_code,
    customer_name, trade_status, trade_status_explain, trade_type, order_time, pay_time,
    consign_time, last_ship_time, gmt_create, gmt_modified, sub_trade_id, goods_no, goods_name,
    sku_no, spec_name, barcode, brand_name, brand_id, trade_goods_name, plat_goods_id,
    inventory_warehouse_name, refund_status, is_gift, is_fit, source_sub_trade_no,
    line.actual_send_count, sales_qty, line.sell_price AS sales_price, line.discount_fee,
    line.sell_total AS sales_amount, line.cost AS cost_amount, line.share_favourable_fee,
    share_favourable_after_fee, line.divide_sell_total, line.share_order_discount_fee,
    TRY_CAST(sign(n) * sign(q) * ((20000 * abs(n) + abs(q)) // (2 * abs(q))) * 0.0001
        AS DECIMAL(18, 4)) AS allocated_unit_price,
    '待确认' AS cost_note,
    gross_profit_amount,
    TRY_CAST(sign(p) * sign(n) * ((2000000 * abs(p) + abs(n)) // nullif(2 * abs(n), 0)) * 0.000001
        AS DECIMAL(10, 6)) AS gross_profit_rate,
    api_gross_profit,
    DATE '2025-06-25' AS data_date
FROM (
    SELECT
        *,
        (net::DECIMAL(28, 4) * 10000)::HUGEINT AS n,
        nullif(sales_qty::DECIMAL(28, 4) * 10000, 0)::HUGEINT AS q,
        (gross_profit_amount::DECIMAL(28, 4) * 10000)::HUGEINT AS p
    FROM current_detail_rows
    WHERE order_time::DATE BETWEEN DATE '2025-05-26' AND DATE '2025-06-25')
