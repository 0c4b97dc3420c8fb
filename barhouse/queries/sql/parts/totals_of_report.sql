-- The control totals of each numeric column of `report`.
SELECT column_name, (SELECT count(*) FROM report) AS row_count, summary.known AS value_count,
    coalesce(summary.total, 0) AS abs_total,
    max(summary.latest) FILTER (summary.kind = 'DATE') OVER () AS latest_date
FROM (
    UNPIVOT (
        SELECT {
            kind: typeof(first(COLUMNS(*))),
            known: count(COLUMNS(*)),
            total: sum(abs(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE))),
            latest: max(try_cast(COLUMNS(*)::VARCHAR AS DATE))
        }
        FROM report
    ) ON COLUMNS(*) INTO NAME column_name VALUE summary
)
QUALIFY summary.kind IN ('INTEGER', 'BIGINT', 'DOUBLE')
