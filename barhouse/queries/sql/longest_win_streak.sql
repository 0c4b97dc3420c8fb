WITH flagged AS (SELECT *, close > prev_close AS hit FROM ($current_returns))
SELECT ticker, max(streak_length) AS max_streak FROM ($streaks_of_flagged) GROUP BY ALL
