SELECT * FROM stock_records WHERE pulled_on = (SELECT max(pulled_on) FROM stock_records)
