SELECT ticker, trade_date, volume,
    avg(volume) OVER w AS avg_volume_20,
    volume / nullif(avg_volume_20, 0) AS volume_spike_ratio
FROM ($current_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
QUALIFY count(*) OVER w = 20 AND volume_spike_ratio IS NOT NULL
