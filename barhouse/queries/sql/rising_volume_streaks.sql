WITH flagged AS (
    SELECT *, lag(volume) OVER (PARTITION BY ticker ORDER BY trade_date) AS before,
        (volume - before) / nullif(before, 0) > 0 AS hit
    FROM ($current_bars)
    QUALIFY before IS NOT NULL
)
FROM ($streaks_of_flagged) WHERE streak_length >= 3
