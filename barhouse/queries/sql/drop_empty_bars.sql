SELECT bar_id, run_id, ticker, trade_date, $values_without_nan, fetched_at
FROM (FROM vendor_bars WHERE NOT $is_empty)
