SELECT
    shop_name,
    date_trunc('hour', trade_time) AS hour_start,
    count(*) AS documents,
    count(DISTINCT trade_no) AS order_count,
    count(*) FILTER (landed_at > trade_time + INTERVAL 24 HOUR) AS late_documents,
    max(landed_at) AS last_landed_at
FROM order_docs
WHERE trade_time IS NOT NULL
GROUP BY ALL
