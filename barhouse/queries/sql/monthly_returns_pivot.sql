SELECT ticker,
    max(monthly_return) FILTER (year_month = '2025-12') AS Dec25,
    max(monthly_return) FILTER (year_month = '2026-01') AS Jan26,
    max(monthly_return) FILTER (year_month = '2026-02') AS Feb26,
    max(monthly_return) FILTER (year_month = '2026-03') AS March26
FROM ($monthly_returns)
GROUP BY ALL
