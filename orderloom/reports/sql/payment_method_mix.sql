-- uses: current_orders
WITH payments AS (
    SELECT
        trade_no,
        shop_name,
        coalesce(list_sum([p.pay_amount FOR p IN trade_order_pay_list]), 0) - coalesce(payment, 0)
            AS excess,
        unnest(trade_order_pay_list) AS pay
    FROM current_orders
)
SELECT
    shop_name,
    pay.pay_type AS pay_type,
    count(*) AS payment_count,
    count(DISTINCT trade_no) AS order_count,
    coalesce(sum(pay.pay_amount), 0)::DECIMAL(28, 4) AS amount,
    amount / nullif(sum(amount) OVER (PARTITION BY shop_name), 0) AS shop_share,
    count(DISTINCT trade_no) FILTER (abs(excess) > 0.01) AS unbalanced_orders
FROM payments
GROUP BY shop_name, pay_type
