WITH runs AS (FROM ($pending_runs) WHERE backfill_date IS NULL ORDER BY run_ts, run_id LIMIT 1)
$batch_of_runs
