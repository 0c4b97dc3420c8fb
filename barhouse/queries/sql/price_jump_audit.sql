WITH splits AS ($effective_splits),
jumps AS (
    SELECT ticker, trade_date, lag(trade_date) OVER w AS prev_date,
        lag(close) OVER w AS prev_close, close, close / prev_close AS price_ratio
    FROM ($current_bars)
    WHERE close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY price_ratio NOT BETWEEN 0.7 AND 1.5
)
SELECT *, (price_ratio * split_ratio BETWEEN 0.7 AND 1.5) IS TRUE AS explained
FROM (
    SELECT * EXCLUDE (prev_date), (
        SELECT product(ratio) FROM splits
        WHERE splits.ticker = jumps.ticker AND ex_date > prev_date AND ex_date <= trade_date
    ) AS split_ratio
    FROM jumps
)
