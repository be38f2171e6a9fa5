-- uses: current_lines
SELECT
    * EXCLUDE (trade_time),
    (first_seen::DATE - trade_time::DATE)::INTEGER AS days_to_claim
FROM (
    SELECT
        trade_no, line_pos, shop_name, goods_no, refund_status, trade_time,
        net AS claimed_amount,
        if(refund_status = '2', net, 0)::DECIMAL(18, 4) AS refunded_amount,
        (SELECT min(d.gmt_modified)
         FROM (SELECT trade_no, gmt_modified, unnest(goods_detail) AS line FROM order_docs) AS d
         WHERE d.trade_no = c.trade_no
             AND d.line.refund_status IN ('1', '2', '3')
             AND d.line.goods_no IS NOT DISTINCT FROM c.goods_no) AS first_seen
    FROM current_lines AS c
    WHERE refund_status IN ('1', '2', '3'))
