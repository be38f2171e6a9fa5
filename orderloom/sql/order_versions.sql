SELECT *, row_number() OVER (PARTITION BY trade_no ORDER BY gmt_modified) AS version_no
FROM (
    SELECT *
    FROM order_docs
    WHERE gmt_modified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_no, gmt_modified ORDER BY doc_id DESC) = 1)
