SELECT run_id, ticker, if(all_empty, 'empty', 'no_data') AS reason
FROM (
    SELECT DISTINCT tickers AS ticker,
        unnest((SELECT list(DISTINCT run_id) FROM vendor_bars)) AS run_id
    FROM watchlist WHERE tickers IS NOT NULL
)
LEFT JOIN (
    SELECT run_id, ticker, bool_and($is_empty) AS all_empty FROM vendor_bars GROUP BY ALL
) USING (run_id, ticker)
WHERE all_empty IS NOT FALSE
