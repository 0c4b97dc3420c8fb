SELECT $stored_columns, fetched_at AS run_ts, bar_id
FROM (FROM vendor_bars WHERE $is_storable AND $is_final)
WHERE ticker IN (SELECT tickers FROM watchlist)
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC
) = 1
