SELECT DISTINCT ON (yr, mo) ticker, year(trade_date)::INT AS yr, month(trade_date)::INT AS mo,
    stddev_samp(daily_return) * 100 AS volatility, count(*) AS trading_days, 1 AS rnk
FROM ($current_returns)
GROUP BY ticker, yr, mo
HAVING trading_days >= 15
ORDER BY yr, mo, volatility DESC NULLS LAST, ticker
