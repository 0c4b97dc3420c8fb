SELECT ticker, trade_date, open, high, low, close, volume, fetched_at, bar_id
FROM ($drop_empty_bars)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY trade_date DESC, fetched_at DESC, bar_id DESC
) = 1
