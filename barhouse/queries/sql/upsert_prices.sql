WITH target AS (SELECT *, 'keep' AS action FROM ($current_bars)),
batch AS (
    SELECT * EXCLUDE (bar_id, action), if(action IS NULL, 'insert', 'update') AS action
    FROM ($normalize_bars)
    LEFT JOIN (SELECT ticker, trade_date, action FROM target) USING (ticker, trade_date)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY run_ts DESC, bar_id DESC
    ) = 1
)
$upserted
