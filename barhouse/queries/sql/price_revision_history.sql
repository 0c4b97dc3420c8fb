SELECT ticker, trade_date, row_number() OVER w::INT AS version, open, high, low, close, volume,
    run_ts AS valid_from, lead(run_ts) OVER w AS valid_to
FROM (
    SELECT *, (open, high, low, close, volume) AS bar FROM (SELECT DISTINCT * FROM stock_prices)
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, trade_date ORDER BY run_ts)
)
WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY run_ts)
