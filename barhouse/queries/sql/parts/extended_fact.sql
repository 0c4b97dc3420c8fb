-- The earlier fact, plus the newest row of each key that it lacks.
SELECT * EXCLUDE (run_ts) FROM stock_prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY run_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00', run_ts DESC
) = 1
