SELECT ticker, strftime(trade_date, '%Y-%m') AS year_month,
    product(1 + daily_return) FILTER (daily_return > -1) - 1 AS monthly_return
FROM ($current_returns)
GROUP BY ALL
