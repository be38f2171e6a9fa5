-- uses: current_lines
SELECT *, if(sell_price > median_price, 'high', 'low') AS direction
FROM (
    SELECT
        trade_no, line_pos, goods_no, spec_name, sell_price,
        quantile_disc(sell_price, 0.5) OVER sku AS median_price
    FROM current_lines
    WHERE sell_price > 0 AND goods_no <> '' AND is_gift IS DISTINCT FROM '1'
    WINDOW sku AS (PARTITION BY goods_no, spec_name)
    QUALIFY count(*) OVER sku >= 5)
WHERE sell_price > 3 * median_price::DECIMAL(28, 4) OR 3 * sell_price::DECIMAL(28, 4) < median_price
