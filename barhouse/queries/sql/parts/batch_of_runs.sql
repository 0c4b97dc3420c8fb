-- The bars that `runs` load, with the latest run winning.
SELECT $stored_columns, run_ts
FROM (
    SELECT * FROM vendor_bars JOIN runs USING (run_id, trade_date)
    WHERE ticker IN (SELECT tickers FROM watchlist) AND NOT $is_empty
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY bar_id DESC) = 1
)
WHERE $is_complete
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_ts DESC, run_id DESC) = 1
