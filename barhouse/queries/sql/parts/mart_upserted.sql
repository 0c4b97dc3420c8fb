-- `target` after `fresh` has been merged into it, leaving stored previous closes alone.
WITH batch AS (
    SELECT fresh.* REPLACE (
        if(target.ticker IS NULL, fresh.prev_close, target.prev_close) AS prev_close
    )
    FROM fresh
    LEFT JOIN target ON target.ticker = fresh.ticker AND target.trade_date = fresh.trade_date
)
$upserted
