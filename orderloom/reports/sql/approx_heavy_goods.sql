SELECT
    line.goods_no AS goods_no,
    count(*) AS line_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM (SELECT unnest(goods_detail) AS line FROM order_docs)
WHERE line.goods_no <> ''
GROUP BY line.goods_no
QUALIFY line_estimate * 200 >= total_lines
