-- uses: current_orders, current_lines
WITH RECURSIVE mentions AS (
    SELECT DISTINCT trade_no, trim(unnest(string_split(written, ',')), ' ') AS number
    FROM (SELECT trade_no, online_trade_no AS written FROM current_orders
          UNION ALL
          SELECT trade_no, source_trade_no FROM current_lines)
), ties AS (
    SELECT trade_no AS one, min(trade_no) OVER (PARTITION BY number) AS other
    FROM mentions WHERE number NOT IN ('', 'nan', 'None', 'NaT', '\N')
), both_ways AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
), reach AS (
    SELECT trade_no AS origin, trade_no FROM current_orders
    UNION
    SELECT origin, other FROM reach JOIN both_ways ON one = trade_no AND other > origin
)
SELECT trade_no, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach
GROUP BY trade_no
