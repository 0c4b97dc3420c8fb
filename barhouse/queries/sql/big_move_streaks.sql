WITH flagged AS (SELECT *, abs(daily_return) > 0.02 AS hit FROM ($current_returns))
FROM ($streaks_of_flagged) WHERE streak_length >= 4
