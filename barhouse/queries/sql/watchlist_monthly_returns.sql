SELECT list_id, strftime(trade_date, '%Y-%m') AS year_month,
    list_unique(flatten(list(held)))::BIGINT AS members, count(*) AS trading_days,
    product(1 + list_return) - 1 AS monthly_return
FROM (
    SELECT list_id, trade_date, list(ticker) AS held, avg(daily_return) AS list_return
    FROM ($current_returns) JOIN (SELECT DISTINCT * FROM watchlist) ON ticker = tickers
    WHERE daily_return > -1
    GROUP BY ALL
)
GROUP BY ALL
