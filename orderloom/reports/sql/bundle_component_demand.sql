-- uses: current_lines
WITH RECURSIVE links AS (
    SELECT DISTINCT bundle_goods_no AS bundle, component_goods_no AS component, component_qty
    FROM bundle_components WHERE COLUMNS(*) IS NOT NULL
), reach AS (
    SELECT bundle, component FROM links
    UNION
    SELECT reach.bundle, links.component FROM reach JOIN links ON links.bundle = reach.component
), endless AS (
    SELECT bundle FROM reach WHERE component IN (SELECT bundle FROM reach WHERE bundle = component)
), sound AS (
    SELECT * FROM links WHERE bundle NOT IN (FROM endless)
), paths AS (
    SELECT goods_no, coalesce(sum(sell_count), 0)::DECIMAL(28, 4) AS quantity, true AS direct
    FROM current_lines WHERE goods_no <> '' GROUP BY goods_no
    UNION ALL
    SELECT component, (quantity * component_qty)::DECIMAL(28, 4), false
    FROM paths JOIN sound ON bundle = goods_no
)
SELECT
    goods_no,
    sum(if(direct, quantity, 0))::DECIMAL(28, 4) AS direct_qty,
    sum(if(direct, 0, quantity))::DECIMAL(28, 4) AS via_bundles_qty,
    goods_no IN (FROM endless) AS cyclic
FROM paths
WHERE goods_no NOT IN (SELECT bundle FROM sound)
GROUP BY goods_no
