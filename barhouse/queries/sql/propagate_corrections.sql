SELECT ticker, trade_date, if(before.known, 'update', 'insert') AS action,
    before.close AS old_close, before.volume AS old_volume, now.close, now.volume,
    metrics.daily_return, ma_50, momentum_rank
FROM ($current_bars) AS now
LEFT JOIN (SELECT *, true AS known FROM ($earlier_fact)) AS before USING (ticker, trade_date)
JOIN ($stock_daily_metrics) AS metrics USING (ticker, trade_date)
LEFT JOIN ($mart_stock_features) USING (ticker, trade_date)
WHERE before.known IS NULL
    OR (before.open, before.high, before.low, before.close, before.volume)
        IS DISTINCT FROM (now.open, now.high, now.low, now.close, now.volume)
