SELECT * EXCLUDE (run_ts) FROM stock_prices
