-- The metrics table over `bars`.
SELECT ticker, trade_date, close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return,
    avg(close) OVER (w ROWS 9 PRECEDING) AS ma_10,
    avg(close) OVER (w ROWS 19 PRECEDING) AS ma_20,
    avg(close) OVER (w ROWS 49 PRECEDING) AS ma_50
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
