-- The rows of `bars` that follow a known close.
SELECT *,
    lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
    CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return
FROM bars
QUALIFY prev_close IS NOT NULL
