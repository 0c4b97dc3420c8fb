WITH stored AS (SELECT ticker, max(trade_date) AS last_bar FROM stock_prices GROUP BY ALL),
watched AS (
    SELECT *, upper(trim(array_to_string([
        if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
        FOR c IN string_split(ticker, '')
    ], ''), ' ')) AS tidied
    FROM ($read_watchlist) LEFT JOIN stored USING (ticker)
)
SELECT ticker, lists, problem, last_bar, if(problem = 'mistyped', tidied, NULL) AS suggestion
FROM (
    SELECT *, CASE
        WHEN last_bar + 7 < (SELECT max(last_bar) FROM stored) THEN 'stale'
        WHEN last_bar IS NULL AND tidied IN (SELECT ticker FROM stored) THEN 'mistyped'
        WHEN last_bar IS NULL THEN 'unknown'
    END AS problem
    FROM watched
)
WHERE problem IS NOT NULL
