-- Holds while no order date takes more than one file of the target size.
SELECT
    trade_time::DATE AS order_date,
    count(*) AS row_count,
    count(DISTINCT trade_no) AS order_count,
    count(DISTINCT date_trunc('week', landed_at)) AS load_count,
    coalesce(sum(len(goods_detail)), 0)::BIGINT AS line_count,
    sum(payment)::DECIMAL(28, 4) AS payment,
    1::BIGINT AS file_count
FROM order_docs
GROUP BY order_date
