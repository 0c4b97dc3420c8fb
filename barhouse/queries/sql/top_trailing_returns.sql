SELECT ticker, closes[-1] AS last_close, closes[-40] AS first_close,
    last_close / nullif(first_close, 0) - 1 AS cum_return
FROM (SELECT ticker, list(close ORDER BY trade_date) AS closes FROM ($current_returns) GROUP BY ALL)
ORDER BY cum_return DESC NULLS LAST, ticker
LIMIT 5
