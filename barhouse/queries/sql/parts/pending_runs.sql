SELECT run_id, run_ts, backfill_date, coalesce(backfill_date, target_date) AS trade_date
FROM load_runs JOIN ($last_completed_session) USING (run_id, run_ts)
WHERE (run_ts <= (SELECT max(run_ts) FROM stock_prices)) IS NOT TRUE
