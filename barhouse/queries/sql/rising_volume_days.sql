SELECT *, lag(volume) OVER w AS prev_volume_1, lag(volume, 2) OVER w AS prev_volume_2
FROM ($current_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY volume > prev_volume_1 AND prev_volume_1 > prev_volume_2
