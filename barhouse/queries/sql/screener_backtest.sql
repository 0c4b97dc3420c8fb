SELECT trade_date,
    row_number() OVER (PARTITION BY trade_date ORDER BY momentum_rank)::INT AS pick_rank,
    ticker, close, return_20d, forward_5d, forward_20d
FROM ($mart_with_outcomes)
WHERE $passes_screen
QUALIFY pick_rank <= 20
