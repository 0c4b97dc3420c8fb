WITH moves AS (FROM ($current_returns) WHERE daily_return IS NOT NULL),
pairs AS (
    SELECT a.tickers AS ticker_a, b.tickers AS ticker_b, count(DISTINCT a.list_id) AS shared_lists
    FROM watchlist AS a JOIN watchlist AS b ON a.list_id = b.list_id AND a.tickers < b.tickers
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, shared_lists, count(*) AS common_days,
    corr(a.daily_return, b.daily_return) AS correlation
FROM pairs
JOIN moves AS a ON a.ticker = ticker_a
JOIN moves AS b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ALL
HAVING common_days >= 60
    AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
