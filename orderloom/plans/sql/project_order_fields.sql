SELECT
    doc_id,
    trade_no,
    trade_time,
    shop_name,
    to_json([
        if(l IS NULL, NULL,
           {sub_trade_id: l.sub_trade_id, goods_no: l.goods_no, brand_name: l.brand_name})
        FOR l IN goods_detail])::VARCHAR AS goods_detail
FROM order_docs
