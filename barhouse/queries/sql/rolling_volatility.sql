SELECT ticker, trade_date, close, daily_return,
    100 * stddev_samp(daily_return) OVER w AS daily_volatility
FROM ($current_returns)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)
QUALIFY count(daily_return) OVER w >= 2
