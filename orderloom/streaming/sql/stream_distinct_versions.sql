SELECT DISTINCT trade_no, gmt_modified, trade_status, is_delete, payment FROM order_docs
