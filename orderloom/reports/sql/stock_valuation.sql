SELECT
    pulled_on,
    warehouse_name,
    count(*) AS record_count,
    count(*) - count(computed) AS unvalued_records,
    sum(cost_value)::DECIMAL(28, 4) AS stated_value,
    sum(computed)::DECIMAL(38, 2) AS computed_value,
    count(*) FILTER (abs(cost_value - computed) > 0.01) AS mismatched_records,
    count(*) FILTER (current_quantity < 0) AS negative_records
FROM (
    SELECT *, round(current_quantity::DECIMAL(38, 4) * cost_price, 2) AS computed
    FROM stock_records)
GROUP BY ALL
