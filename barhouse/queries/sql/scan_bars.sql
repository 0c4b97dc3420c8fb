SELECT DISTINCT * EXCLUDE (run_id)
FROM ($drop_empty_bars)
WHERE trade_date >= DATE '2026-06-01' AND trade_date < DATE '2026-07-01'
    AND ticker IN (SELECT tickers FROM watchlist)
