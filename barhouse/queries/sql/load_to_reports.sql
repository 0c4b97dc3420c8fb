WITH loaded AS MATERIALIZED ($daily_load)
FROM (
    WITH stock_prices AS (FROM loaded)
    SELECT 'big_move_streaks', *
    FROM (WITH report AS ($big_move_streaks) $totals_of_report) UNION ALL
    SELECT 'down_streaks', *
    FROM (WITH report AS ($down_streaks) $totals_of_report) UNION ALL
    SELECT 'drawdown', *
    FROM (WITH report AS ($drawdown) $totals_of_report) UNION ALL
    SELECT 'highest_volume_days', *
    FROM (WITH report AS ($highest_volume_days) $totals_of_report) UNION ALL
    SELECT 'longest_win_streak', *
    FROM (WITH report AS ($longest_win_streak) $totals_of_report) UNION ALL
    SELECT 'lowest_volume_days', *
    FROM (WITH report AS ($lowest_volume_days) $totals_of_report) UNION ALL
    SELECT 'monthly_returns', *
    FROM (WITH report AS ($monthly_returns) $totals_of_report) UNION ALL
    SELECT 'monthly_returns_pivot', *
    FROM (WITH report AS ($monthly_returns_pivot) $totals_of_report) UNION ALL
    SELECT 'most_volatile_monthly', *
    FROM (WITH report AS ($most_volatile_monthly) $totals_of_report) UNION ALL
    SELECT 'most_volatile_monthly_robust', *
    FROM (WITH report AS ($most_volatile_monthly_robust) $totals_of_report) UNION ALL
    SELECT 'moving_average_recent', *
    FROM (WITH report AS ($moving_average_recent) $totals_of_report) UNION ALL
    SELECT 'moving_average_strict', *
    FROM (WITH report AS ($moving_average_strict) $totals_of_report) UNION ALL
    SELECT 'numbered_history', *
    FROM (WITH report AS ($numbered_history) $totals_of_report) UNION ALL
    SELECT 'rising_volume_days', *
    FROM (WITH report AS ($rising_volume_days) $totals_of_report) UNION ALL
    SELECT 'rising_volume_streaks', *
    FROM (WITH report AS ($rising_volume_streaks) $totals_of_report) UNION ALL
    SELECT 'rolling_volatility', *
    FROM (WITH report AS ($rolling_volatility) $totals_of_report) UNION ALL
    SELECT 'rolling_volatility_strict', *
    FROM (WITH report AS ($rolling_volatility_strict) $totals_of_report) UNION ALL
    SELECT 'top_daily_gainers', *
    FROM (WITH report AS ($top_daily_gainers) $totals_of_report) UNION ALL
    SELECT 'top_trailing_returns', *
    FROM (WITH report AS ($top_trailing_returns) $totals_of_report) UNION ALL
    SELECT 'trading_signals_latest', *
    FROM (WITH report AS ($trading_signals_latest) $totals_of_report) UNION ALL
    SELECT 'trading_signals_on_date', *
    FROM (WITH report AS ($trading_signals_on_date) $totals_of_report) UNION ALL
    SELECT 'volume_spike_percentiles', *
    FROM (WITH report AS ($volume_spike_percentiles) $totals_of_report) UNION ALL
    SELECT 'volume_spikes', *
    FROM (WITH report AS ($volume_spikes) $totals_of_report) UNION ALL
    SELECT 'volume_spikes_strict', *
    FROM (WITH report AS ($volume_spikes_strict) $totals_of_report)
) AS totals(report)
