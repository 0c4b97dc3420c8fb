SELECT ticker, trade_date, volume,
    row_number() OVER (PARTITION BY ticker ORDER BY volume, trade_date)::INT AS rank
FROM ($current_bars)
WHERE volume <> 0
QUALIFY rank <= 3
