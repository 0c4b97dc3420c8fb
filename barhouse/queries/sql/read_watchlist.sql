SELECT tickers AS ticker, count(DISTINCT list_id) AS lists, count(*) AS entries
FROM watchlist
WHERE replace(tickers, ' ', '') <> ''
GROUP BY ALL
