SELECT ticker, trade_date, close,
    max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS rolling_max,
    (close - rolling_max) / nullif(rolling_max, 0) * 100 AS drawdown
FROM ($current_bars)
