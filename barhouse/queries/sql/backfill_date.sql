WITH target AS (FROM stock_prices),
batch AS (
    SELECT $stored_columns, TIMESTAMPTZ '2026-08-01 12:00:00+00' AS run_ts
    FROM (
        SELECT * FROM vendor_bars
        WHERE trade_date = DATE '2026-06-22'
            AND ticker IN (SELECT tickers FROM watchlist) AND NOT $is_empty
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, bar_id DESC) = 1
    )
    WHERE $is_complete
)
$upserted
