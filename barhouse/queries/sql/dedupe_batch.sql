SELECT run_id, $stored_columns, run_ts
FROM (FROM vendor_bars WHERE $is_storable) JOIN load_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id, ticker, trade_date ORDER BY bar_id) = 1
