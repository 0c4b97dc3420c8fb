SELECT strftime(trade_date, '%Y-%m') AS year_month, (10 * p // n + 1)::INT AS decile,
    count(forward_5d) AS observations, avg(forward_5d) AS mean_forward_5d,
    avg((forward_5d > 0)::INT) AS hit_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY momentum_rank) - 1 AS p,
        count(*) OVER (PARTITION BY trade_date) AS n
    FROM ($mart_with_outcomes)
)
GROUP BY ALL
