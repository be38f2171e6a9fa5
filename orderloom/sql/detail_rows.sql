-- Every document as rows of the sales detail table with a usable key, before any is chosen.
WITH flat AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_pos
    FROM (SELECT * EXCLUDE (goods_detail), if(len(goods_detail) > 0, goods_detail, [NULL]) AS lines
          FROM order_docs)
), shaped AS (
    SELECT
        struct_pack(
            doc_id, landed_at, is_delete, line_pos, trade_status, order_time := trade_time,
            pay_time, consign_time, last_ship_time, gmt_create, gmt_modified,
            api_gross_profit := gross_profit, line := line, net := coalesce(
                line.share_favourable_after_fee, line.divide_sell_total, line.sell_total)
        ) AS typed,
        trade_no, trade_id, source_trade_no, online_trade_no, shop_name, shop_id, shop_code,
        coalesce(nullif(line.source_trade_no, ''), online_trade_no) AS online_order_no,
        logistic_name AS logistics_name, main_postid AS logistics_no, warehouse_name,
        coalesce(nullif(line.inventory_warehouse_name, ''), warehouse_name)
            AS display_warehouse_name,
        customer_code, customer_name, trade_status_explain, trade_type,
        if(regexp_full_match(coalesce(line.sub_trade_id, ''), '[\s\x0B\x85\pZ]*'),
           concat(trade_no, '_', line.goods_no, '_', line_pos), line.sub_trade_id) AS sub_trade_id,
        line.goods_no, line.goods_name, line.sku_no, line.spec_name, line.barcode, line.brand_name,
        line.brand_id, line.trade_goods_name, line.plat_goods_id, line.inventory_warehouse_name,
        line.refund_status, line.is_gift, line.is_fit,
        line.source_subtrade_no AS source_sub_trade_no
    FROM flat
), cleaned AS (
    SELECT
        typed.*,
        if(COLUMNS(* EXCLUDE typed) IN ('', 'nan', 'None', 'NaT', '\N'),
           NULL, COLUMNS(* EXCLUDE typed))
    FROM shaped
)
SELECT
    *,
    line.sell_count AS sales_qty,
    net AS share_favourable_after_fee,
    TRY_CAST(net::DECIMAL(28, 4) - line.cost AS DECIMAL(18, 4)) AS gross_profit_amount
FROM cleaned
WHERE trade_no IS NOT NULL AND sub_trade_id IS NOT NULL
