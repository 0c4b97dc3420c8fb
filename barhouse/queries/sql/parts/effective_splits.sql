SELECT ticker, ex_date, ratio FROM split_notices
QUALIFY ratio > 0 AND row_number() OVER (
    PARTITION BY ticker, ex_date ORDER BY announced_at DESC, notice_id DESC
) = 1
