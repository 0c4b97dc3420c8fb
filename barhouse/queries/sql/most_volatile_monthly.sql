SELECT DISTINCT ON (yr, mo) ticker, year(trade_date)::INT AS yr, month(trade_date)::INT AS mo,
    round(stddev_samp(daily_return) * 100, 2) AS volatility, 1 AS rnk
FROM ($current_returns)
GROUP BY ticker, yr, mo
HAVING count(daily_return) > 0
ORDER BY yr, mo, volatility DESC NULLS LAST, ticker
