-- uses: current_lines
-- Grows each frequent set by one later goods at a time, carrying the orders that contain it.
WITH RECURSIVE bought AS (
    SELECT DISTINCT trade_no, goods_no
    FROM current_lines WHERE goods_no <> '' AND is_gift IS DISTINCT FROM '1'
), baskets AS (
    SELECT count(DISTINCT trade_no) FROM bought
), singles AS (
    SELECT goods_no, list(trade_no) AS orders, count(*) / (FROM baskets) AS own_support
    FROM bought GROUP BY goods_no HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM baskets)
), frequent AS (
    SELECT [goods_no] AS members, orders, own_support AS expected FROM singles
    UNION ALL
    SELECT list_append(members, goods_no), list(trade_no), max(expected * own_support)
    FROM (SELECT members, expected, unnest(orders) AS trade_no FROM frequent)
    JOIN bought USING (trade_no)
    JOIN (SELECT goods_no, own_support FROM singles) USING (goods_no)
    WHERE goods_no > members[-1]
    GROUP BY members, goods_no
    HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM baskets)
)
SELECT
    array_to_string(members, ',') AS goods_set,
    len(members)::INTEGER AS set_size,
    len(orders) AS basket_count,
    len(orders) / (FROM baskets) AS support,
    len(orders) / (FROM baskets) / expected AS lift
FROM frequent
WHERE len(members) > 1
