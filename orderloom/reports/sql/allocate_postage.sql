-- uses: current_lines
WITH weighted AS (
    SELECT
        trade_no,
        line_pos,
        sign(post_fee) AS direction,
        round(abs(post_fee)::DECIMAL(28, 4) * 100)::HUGEINT AS cents,
        if(max(net) OVER (PARTITION BY trade_no) > 0,
           greatest(net, 0)::DECIMAL(28, 4) * 10000, 1)::HUGEINT AS weight
    FROM current_lines
    WHERE post_fee IS NOT NULL
), divided AS (
    SELECT
        *,
        cents * weight // sum(weight) OVER (PARTITION BY trade_no) AS base,
        cents * weight % sum(weight) OVER (PARTITION BY trade_no) AS rest
    FROM weighted
), topped_up AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY trade_no ORDER BY rest DESC, line_pos)
            <= cents - sum(base) OVER (PARTITION BY trade_no) AS extra
    FROM divided
)
SELECT
    trade_no,
    line_pos,
    (direction * (base + extra::INTEGER) * 0.01)::DECIMAL(18, 2) AS postage_share
FROM topped_up
