-- The mart in `target` after a 120 day lookback refresh from `fact`.
WITH bars AS (
    FROM fact WHERE (trade_date + 120 < (SELECT max(trade_date) FROM target)) IS NOT TRUE
),
fresh AS (FROM ($mart_of_bars) WHERE vol_20d IS NOT NULL AND avg_volume_20d IS NOT NULL)
FROM ($mart_upserted)
