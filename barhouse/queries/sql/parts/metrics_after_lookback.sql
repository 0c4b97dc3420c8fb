-- The metrics in `target` after a 50 day lookback refresh from `fact`.
WITH bars AS (FROM fact WHERE (trade_date + 50 < (SELECT max(trade_date) FROM target)) IS NOT TRUE),
batch AS ($metrics_of_bars)
$upserted
