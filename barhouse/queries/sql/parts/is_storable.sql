(ticker IS NOT NULL AND trade_date IS NOT NULL AND $is_complete)
