SELECT time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS hour_start, count(*) AS bars,
    count(*) FILTER (defect = 'no_key') AS keyless_bars,
    count(*) FILTER (defect = 'empty') AS empty_bars,
    count(*) FILTER (defect = 'incomplete') AS incomplete_bars,
    count(*) FILTER (defect IS NULL) AS complete_bars
FROM (SELECT DISTINCT bar_id, fetched_at, $defect AS defect FROM vendor_bars)
GROUP BY ALL
