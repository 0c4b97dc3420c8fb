SELECT trade_date, count(*) AS tickers,
    count(*) FILTER (daily_return > 0) AS advancers,
    count(*) FILTER (daily_return < 0) AS decliners,
    count(*) FILTER (close > high_20d) AS new_highs,
    sum(is_volume_spike)::BIGINT AS volume_spikes,
    sum(is_breakout_candidate)::BIGINT AS breakouts,
    median(daily_return) AS median_return,
    sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM ($mart_stock_features)
GROUP BY trade_date
