WITH runs AS (
    SELECT run_id, run_ts, coalesce(backfill_date, target_date) AS trade_date
    FROM load_runs JOIN ($last_completed_session) USING (run_id, run_ts)
    WHERE run_id IN (SELECT run_id FROM vendor_bars)
), kept AS (
    SELECT *, $is_complete AS complete FROM vendor_bars JOIN runs USING (run_id, trade_date)
    WHERE ticker IN (SELECT tickers FROM watchlist) AND NOT $is_empty
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY bar_id DESC) = 1
), outcomes AS (
    SELECT run_id, CASE
        WHEN NOT complete THEN 'rejected'
        WHEN s.run_ts IS NULL THEN 'missing'
        WHEN s.open = k.open AND s.high = k.high AND s.low = k.low AND s.close = k.close
            AND s.volume = trunc(k.volume) THEN 'matching'
        WHEN s.run_ts > k.run_ts THEN 'superseded'
        ELSE 'differing'
    END AS outcome
    FROM kept AS k LEFT JOIN ($current_bars) AS s USING (ticker, trade_date)
)
SELECT run_id, trade_date AS load_date,
    (SELECT count(DISTINCT tickers) FROM watchlist) - count(outcome) AS skipped,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'missing') AS missing,
    count(*) FILTER (outcome = 'matching') AS matching,
    count(*) FILTER (outcome = 'superseded') AS superseded,
    count(*) FILTER (outcome = 'differing') AS differing
FROM runs LEFT JOIN outcomes USING (run_id)
GROUP BY run_id, trade_date
