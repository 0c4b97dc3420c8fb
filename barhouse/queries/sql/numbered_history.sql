SELECT ticker, trade_date, close,
    count(*) OVER (PARTITION BY ticker ORDER BY trade_date)::INT AS row_num
FROM ($current_bars)
