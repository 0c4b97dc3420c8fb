WITH e AS MATERIALIZED ($incremental_metrics),
s AS MATERIALIZED ($incremental_metrics_lookback),
compared AS (
    SELECT e.trade_date, s.ticker IS NULL AS missing, unnest([1, 10, 20, 50]) AS span,
        unnest([s.daily_return, s.ma_10, s.ma_20, s.ma_50]) AS have,
        unnest([e.daily_return, e.ma_10, e.ma_20, e.ma_50]) AS want
    FROM e LEFT JOIN s ON s.ticker = e.ticker AND s.trade_date = e.trade_date
)
SELECT trade_date,
    count(*) FILTER (span = 1) AS expected_rows,
    count(*) FILTER (span = 1 AND missing) AS missing_rows,
    count(*) FILTER (span = 1 AND wrong) AS wrong_returns,
    count(*) FILTER (span = 10 AND wrong) AS wrong_ma_10,
    count(*) FILTER (span = 20 AND wrong) AS wrong_ma_20,
    count(*) FILTER (span = 50 AND wrong) AS wrong_ma_50
FROM ($drift_of_compared)
GROUP BY ALL
