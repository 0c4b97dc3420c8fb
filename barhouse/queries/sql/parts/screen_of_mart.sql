SELECT ticker, trade_date, close, return_5d, return_20d, return_50d, vol_20d, avg_volume_20d,
    pct_of_20d_high, momentum_rank
FROM mart
QUALIFY trade_date = max(trade_date) OVER () AND $passes_screen
ORDER BY momentum_rank
LIMIT 20
