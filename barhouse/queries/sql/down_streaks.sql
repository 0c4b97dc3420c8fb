WITH flagged AS (SELECT *, round(daily_return * 100, 2) < 0 AS hit FROM ($current_returns))
FROM ($streaks_of_flagged) WHERE streak_length >= 5
