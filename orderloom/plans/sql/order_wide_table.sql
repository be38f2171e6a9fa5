SELECT
    doc_id,
    if(len(goods_detail) > 0, place - 1, NULL)::INTEGER AS line_pos,
    coalesce(COLUMNS('^trade_no$|^source_trade_no$|^shop_name$'), ''),
    trade_time,
    is_delete,
    if(len(flag_names) > 0, to_json(flag_names)::VARCHAR, '') AS flag_names,
    coalesce(line.sub_trade_id, '') AS goods_sub_trade_id,
    coalesce(line.source_trade_no, '') AS goods_source_trade_no,
    coalesce(line.goods_no, '') AS goods_goods_no,
    if(len(line.goods_tags) > 0, to_json(line.goods_tags)::VARCHAR, '') AS goods_goods_tags,
    line.sell_count AS goods_sell_count,
    line.sell_total AS goods_sell_total
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT *, if(len(goods_detail) > 0, goods_detail, [NULL]) AS lines FROM order_docs))
