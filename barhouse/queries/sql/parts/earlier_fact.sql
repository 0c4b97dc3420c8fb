-- The current bars as they stood before June 2026.
SELECT * EXCLUDE (run_ts) FROM stock_prices
WHERE run_ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_ts DESC) = 1
