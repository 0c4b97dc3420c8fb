WITH candidates AS (
    FROM ($mart_stock_features) QUALIFY trade_date = max(trade_date) OVER () AND $passes_screen
)
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY momentum_rank)::INT AS list_rank,
    ticker, trade_date, close, return_20d, vol_20d, momentum_rank
FROM candidates JOIN (SELECT DISTINCT * FROM watchlist) ON ticker = tickers
QUALIFY list_rank <= 20
