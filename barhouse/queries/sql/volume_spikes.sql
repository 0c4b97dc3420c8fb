SELECT ticker, trade_date, volume,
    avg(volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING) AS avg_volume_20,
    1 AS volume_spike_flag
FROM ($current_bars)
QUALIFY volume > 2 * avg_volume_20
