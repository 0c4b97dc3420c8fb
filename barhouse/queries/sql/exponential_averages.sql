WITH RECURSIVE closes AS (
    SELECT ticker, trade_date, close, count(*) OVER (PARTITION BY ticker ORDER BY trade_date) AS n
    FROM ($current_bars) WHERE close IS NOT NULL
),
walk (ticker, trade_date, close, n, ema_12, ema_26, macd_signal) AS (
    SELECT *, close, close, 0::DOUBLE FROM closes WHERE n = 1
    UNION ALL
    SELECT closes.*,
        ema_12 + (closes.close - ema_12) * 2 / 13 AS fast,
        ema_26 + (closes.close - ema_26) * 2 / 27 AS slow,
        macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM walk JOIN closes ON closes.ticker = walk.ticker AND closes.n = walk.n + 1
)
SELECT ticker, trade_date, close, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM walk
