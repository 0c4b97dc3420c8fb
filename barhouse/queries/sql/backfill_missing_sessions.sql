WITH fills AS (
    SELECT $stored_columns, fetched_at AS run_ts
    FROM (FROM vendor_bars WHERE $is_storable AND $is_final)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC
    ) = 1
)
SELECT ticker, trade_date, run_ts IS NOT NULL AS filled, open, high, low, close, volume, run_ts
FROM ($absent_sessions) LEFT JOIN fills USING (ticker, trade_date)
