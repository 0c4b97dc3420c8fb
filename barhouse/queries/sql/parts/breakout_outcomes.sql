SELECT ticker, trade_date, (later_close > close)::INT AS outcome,
    CASE
        WHEN trade_date >= DATE '2026-04-01' THEN 'test'
        WHEN outcome IS NOT NULL AND later_date < DATE '2026-04-01' THEN 'train'
        ELSE 'unused'
    END AS split
FROM ($mart_stock_features) JOIN (
    SELECT ticker, trade_date,
        lead(close, 5) OVER w AS later_close, lead(trade_date, 5) OVER w AS later_date
    FROM ($current_bars)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
) USING (ticker, trade_date)
WHERE is_breakout_candidate = 1
