-- uses: current_lines
WITH sales AS (
    SELECT goods_no, sum(net)::DECIMAL(28, 4) AS net_amount
    FROM current_lines WHERE goods_no <> '' GROUP BY ALL HAVING sum(net) > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS place,
        sum(net_amount) OVER ranking AS so_far,
        sum(net_amount) OVER () AS whole
    FROM sales
    WINDOW ranking AS (ORDER BY net_amount DESC, goods_no)
)
SELECT
    goods_no,
    net_amount,
    place,
    so_far / whole AS cumulative_share,
    CASE WHEN so_far - net_amount < whole * 0.8 THEN 'A'
         WHEN so_far - net_amount < whole * 0.95 THEN 'B'
         ELSE 'C'
    END AS abc_class
FROM ranked
