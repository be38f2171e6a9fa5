-- uses: current_lines
WITH sums AS (
    SELECT
        pulled_on,
        goods_no,
        sku_name,
        (sum(current_quantity::DECIMAL(38, 4) * cost_price) * 100000000)::HUGEINT AS n,
        (sum(current_quantity) * 10000)::HUGEINT AS d
    FROM stock_records
    WHERE cost_price IS NOT NULL AND current_quantity > 0
    GROUP BY ALL
), costs AS (
    SELECT *, (sign(n) * ((2 * abs(n) + d) // (2 * d)) * 0.0001)::DECIMAL(18, 4) AS unit_cost
    FROM sums
)
SELECT
    trade_no,
    line_pos,
    pulled_on AS cost_date,
    unit_cost,
    TRY_CAST(line_profit AS DECIMAL(18, 4)) AS booked_profit,
    TRY_CAST(net - unit_cost::DECIMAL(38, 4) * sell_count AS DECIMAL(18, 4)) AS restated_profit
FROM current_lines AS l
LEFT JOIN costs AS c
    ON c.goods_no = l.goods_no AND c.sku_name = l.spec_name AND c.pulled_on <= l.trade_time::DATE
QUALIFY row_number() OVER (PARTITION BY trade_no, line_pos ORDER BY pulled_on DESC) = 1
