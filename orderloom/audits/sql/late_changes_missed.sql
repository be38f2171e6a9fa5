-- uses: newest_docs
SELECT
    trade_time::DATE AS order_date,
    count(*) AS order_count,
    count(*) FILTER (age > 30) AS missed_orders,
    count(*) FILTER (age > 30 AND is_delete = 1) AS missed_deletions,
    coalesce(sum(payment) FILTER (age > 30), 0)::DECIMAL(28, 4) AS missed_payment,
    max(age)::INTEGER AS max_age_days
FROM (SELECT *, gmt_modified::DATE - trade_time::DATE AS age FROM newest_docs)
WHERE age IS NOT NULL
GROUP BY ALL
