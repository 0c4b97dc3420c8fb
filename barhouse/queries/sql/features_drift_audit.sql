WITH e AS MATERIALIZED ($incremental_features),
s AS MATERIALIZED ($incremental_features_lookback),
compared AS (
    SELECT e.trade_date, s.ticker IS NULL AS missing,
        unnest(['close', 'momentum', 'volatility', 'breakout', 'rank']) AS field,
        unnest([s.prev_close, s.return_20d, s.vol_20d, s.is_breakout_candidate, s.momentum_rank])
            AS have,
        unnest([e.prev_close, e.return_20d, e.vol_20d, e.is_breakout_candidate, e.momentum_rank])
            AS want
    FROM e LEFT JOIN s ON s.ticker = e.ticker AND s.trade_date = e.trade_date
)
SELECT trade_date,
    count(*) FILTER (field = 'close') AS expected_rows,
    count(*) FILTER (field = 'close' AND missing) AS missing_rows,
    count(*) FILTER (field = 'close' AND wrong) AS wrong_prev_closes,
    count(*) FILTER (field = 'momentum' AND wrong) AS wrong_momentum,
    count(*) FILTER (field = 'volatility' AND wrong) AS wrong_volatility,
    count(*) FILTER (field = 'breakout' AND wrong) AS wrong_breakouts,
    count(*) FILTER (field = 'rank' AND wrong) AS wrong_ranks
FROM ($drift_of_compared)
GROUP BY ALL
