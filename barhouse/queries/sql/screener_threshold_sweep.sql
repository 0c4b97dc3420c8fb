WITH grid AS (
    SELECT *, unnest([100, 150, 185, 200]) AS min_volume_pct
    FROM (SELECT *, unnest([2, 5, 50]) AS max_vol_pct
          FROM (SELECT unnest([0, 5, 10, 20]) AS min_return_pct))
),
breakouts AS (FROM ($mart_with_outcomes) WHERE is_breakout_candidate = 1)
SELECT grid.*, count(forward_5d) AS signals, avg(forward_5d) AS mean_forward_5d,
    avg((forward_5d > 0)::INT) AS hit_rate
FROM grid
LEFT JOIN breakouts ON return_20d > min_return_pct / 100 AND vol_20d < max_vol_pct / 100
    AND volume / nullif(avg_volume_20d, 0) > min_volume_pct / 100
GROUP BY ALL
