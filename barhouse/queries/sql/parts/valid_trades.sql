SELECT DISTINCT *, timezone('America/New_York', traded_at) AS local_time
FROM trade_ticks
WHERE ticker IS NOT NULL AND price > 0 AND shares > 0
