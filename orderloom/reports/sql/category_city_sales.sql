-- uses: current_orders
WITH shops AS (
    SELECT shop_id, channel_category
    FROM channels
    QUALIFY row_number() OVER (
        PARTITION BY shop_id
        ORDER BY gmt_modified DESC NULLS LAST, channel_category DESC NULLS LAST) = 1
)
SELECT
    channel_category,
    city,
    count(*) AS order_count,
    count(pay_time) AS paid_orders,
    count(DISTINCT nullif(customer_code, '')) AS customer_count,
    sum(payment)::DECIMAL(28, 4) AS paid_amount
FROM current_orders LEFT JOIN shops USING (shop_id)
WHERE trade_time >= TIMESTAMP '2025-06-01' AND trade_time < TIMESTAMP '2025-06-26'
GROUP BY ALL
