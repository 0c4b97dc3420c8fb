SELECT ticker, trade_date, count(*) AS delivered_rows,
    min(close) AS min_close, max(close) AS max_close,
    min(volume) AS min_volume, max(volume) AS max_volume, max(fetched_at) AS last_fetched_at
FROM vendor_bars
WHERE $is_storable AND $is_final
GROUP BY ALL
HAVING count(DISTINCT (close, volume)) > 1
