-- uses: current_lines
SELECT
    trade_no, line_pos, sub_trade_id, goods_no,
    coalesce(len(times), 0) AS package_count,
    coalesce(list_min(times), consign_time) AS first_consign_time,
    coalesce(list_max(times), consign_time) AS final_consign_time
FROM (
    SELECT
        *,
        if(regexp_full_match(sub_trade_id, '[\s\x0B\x85\pZ]*'), [],
           [p.consign_time FOR p IN package_detail IF p.sub_trade_id = l.sub_trade_id]) AS times
    FROM current_lines AS l)
