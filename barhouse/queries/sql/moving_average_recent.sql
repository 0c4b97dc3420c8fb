SELECT ticker, trade_date, close,
    avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
        AS moving_average_7_day
FROM ($current_bars)
WHERE trade_date >= DATE '2026-06-30' - 30
