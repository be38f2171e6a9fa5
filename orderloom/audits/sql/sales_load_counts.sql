WITH docs AS (
    SELECT
        *,
        coalesce(len(goods_detail), 0) = 0 AS lineless,
        if(lineless, [NULL], goods_detail) AS lines,
        if(is_delete = 1, [], lines) AS kept
    FROM order_docs
)
SELECT
    landed_at::DATE AS landed_on,
    warehouse_name,
    count(*) AS documents,
    count(DISTINCT trade_no) AS order_count,
    count(*) FILTER (lineless) AS lineless_documents,
    sum(len(lines))::BIGINT AS flattened_rows,
    sum(len(lines) - len(kept))::BIGINT AS deleted_rows,
    sum(len(kept))::BIGINT AS kept_rows,
    sum(len([1 FOR l IN kept
             IF regexp_full_match(coalesce(l.sub_trade_id, ''), '[\s\x0B\x85\pZ]*')]))::BIGINT
        AS repaired_keys,
    sum(len([1 FOR l IN kept IF l.cost IS NULL]))::BIGINT AS unknown_costs
FROM docs
GROUP BY ALL
