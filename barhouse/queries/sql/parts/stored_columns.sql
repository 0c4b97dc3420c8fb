ticker, trade_date, open, high, low, close, trunc(volume)::BIGINT AS volume
