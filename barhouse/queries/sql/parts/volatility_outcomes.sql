SELECT ticker, trade_date, vol_20d, actual,
    CASE
        WHEN trade_date >= DATE '2026-04-01' THEN 'test'
        WHEN actual IS NOT NULL AND last_date < DATE '2026-04-01' THEN 'train'
        ELSE 'unused'
    END AS split
FROM ($mart_stock_features) JOIN (
    SELECT ticker, trade_date, max(trade_date) OVER w AS last_date,
        if(count(daily_return) OVER w = 20, stddev_samp(daily_return) OVER w, NULL) AS actual
    FROM ($stock_daily_metrics)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
) USING (ticker, trade_date)
WHERE vol_20d IS NOT NULL
