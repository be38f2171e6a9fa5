-- uses: order_versions
WITH pooled AS (
    SELECT
        trade_no,
        version_no,
        [line.goods_no] AS goods,
        coalesce(sum(line.sell_count), 0)::DECIMAL(28, 4) AS quantity
    FROM (SELECT trade_no, version_no, unnest(goods_detail) AS line FROM order_versions)
    GROUP BY ALL
)
SELECT
    trade_no,
    gmt_modified,
    goods[1] AS goods_no,
    CASE WHEN earlier.quantity IS NULL THEN 'added'
         WHEN later.quantity IS NULL THEN 'removed'
         ELSE 'changed'
    END AS change_type,
    earlier.quantity AS old_qty,
    later.quantity AS new_qty
FROM (SELECT * REPLACE (version_no + 1 AS version_no) FROM pooled) AS earlier
FULL JOIN pooled AS later USING (trade_no, version_no, goods)
JOIN order_versions USING (trade_no, version_no)
WHERE version_no > 1 AND earlier.quantity IS DISTINCT FROM later.quantity
