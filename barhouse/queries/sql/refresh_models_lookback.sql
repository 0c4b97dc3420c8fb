WITH third_fact AS (
    SELECT *,
        1 + (run_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00')::INT
            + (run_ts >= TIMESTAMPTZ '2026-06-16 00:00:00+00')::INT AS refresh
    FROM stock_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY refresh, run_ts DESC) = 1
),
second_fact AS (FROM third_fact WHERE refresh <= 2),
first_fact AS (FROM third_fact WHERE refresh = 1),
first_metrics AS (WITH bars AS (FROM first_fact) $metrics_of_bars),
second_metrics AS (
    WITH target AS (FROM first_metrics), fact AS (FROM second_fact) FROM ($metrics_after_lookback)
),
metrics AS (
    WITH target AS (FROM second_metrics), fact AS (FROM third_fact) FROM ($metrics_after_lookback)
),
first_mart AS (
    WITH bars AS (FROM first_fact)
    FROM ($mart_of_bars) WHERE vol_20d IS NOT NULL AND avg_volume_20d IS NOT NULL
),
second_mart AS (
    WITH target AS (FROM first_mart), fact AS (FROM second_fact) FROM ($mart_after_lookback)
),
mart AS (WITH target AS (FROM second_mart), fact AS (FROM third_fact) FROM ($mart_after_lookback))
SELECT ticker, trade_date, third_fact.close, third_fact.volume,
    metrics.ticker IS NOT NULL AS in_metrics, metrics.daily_return, ma_10, ma_20, ma_50,
    mart.ticker IS NOT NULL AS in_mart, prev_close, return_20d, return_50d, vol_20d,
    is_breakout_candidate, momentum_rank
FROM third_fact
LEFT JOIN metrics USING (ticker, trade_date)
LEFT JOIN mart USING (ticker, trade_date)
