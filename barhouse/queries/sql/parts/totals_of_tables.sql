-- Daily totals of `prices`, of the fact table `bars`, and of the two models over it.
SELECT 'analytics.' || name AS table_name, trade_date, count(*) AS row_count,
    count(DISTINCT ticker) AS tickers, coalesce(sum(abs(close)), 0) AS close_total,
    coalesce(sum(abs(checked)), 0) AS value_total
FROM (
    SELECT 'stock_prices' AS name, ticker, trade_date, close, volume::DOUBLE AS checked FROM prices
    UNION ALL
    SELECT 'fact_stock_daily', ticker, trade_date, close, volume FROM bars
    UNION ALL
    SELECT 'stock_daily_metrics', ticker, trade_date, close, ma_50 FROM ($metrics_of_bars)
    UNION ALL
    SELECT 'mart_stock_features', ticker, trade_date, close, return_20d FROM ($mart_of_bars)
)
GROUP BY ALL
