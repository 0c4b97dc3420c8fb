SELECT ticker, trade_date, volume,
    row_number() OVER (PARTITION BY ticker ORDER BY volume DESC NULLS LAST, trade_date)::INT AS rank
FROM ($current_bars)
QUALIFY rank <= 3
