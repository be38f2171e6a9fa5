SELECT *
FROM order_docs
QUALIFY row_number() OVER (
    PARTITION BY trade_no ORDER BY gmt_modified DESC NULLS LAST, doc_id DESC) = 1
