-- The runs of adjacent rows of `flagged` on which `hit` is true.
SELECT ticker, streak_group, count(*) AS streak_length,
    min(trade_date) AS start_date, max(trade_date) AS end_date
FROM (
    SELECT *,
        count(*) FILTER (hit IS NOT TRUE) OVER (PARTITION BY ticker ORDER BY trade_date)::INT
            AS streak_group
    FROM flagged
)
WHERE hit
GROUP BY ALL
