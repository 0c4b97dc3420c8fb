-- The newest row of each ticker and date.
SELECT * FROM stock_prices
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_ts DESC) = 1
