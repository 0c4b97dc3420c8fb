WITH left_over AS (
    FROM stock_prices ANTI JOIN market_holidays ON trade_date = holiday_date
    WHERE isodow(trade_date) <= 5
),
old_mart AS (WITH bars AS ($current_bars) $mart_of_bars),
bars AS (FROM ($current_bars) SEMI JOIN left_over USING (ticker, trade_date)),
counts AS (SELECT ticker, trade_date, count(*) AS copies FROM left_over GROUP BY ALL)
SELECT ticker, trade_date, coalesce(copies, 0) AS price_rows, bars.close, metrics.daily_return,
    ma_50, mart.return_50d, mart.avg_volume_20d, old_mart.momentum_rank AS old_momentum_rank,
    mart.momentum_rank
FROM (SELECT DISTINCT ticker, trade_date FROM stock_prices)
LEFT JOIN counts USING (ticker, trade_date)
LEFT JOIN bars USING (ticker, trade_date)
LEFT JOIN ($metrics_of_bars) AS metrics USING (ticker, trade_date)
LEFT JOIN ($mart_of_bars) AS mart USING (ticker, trade_date)
LEFT JOIN old_mart USING (ticker, trade_date)
