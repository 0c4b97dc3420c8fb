SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (
    UNPIVOT (
        SELECT
            count(DISTINCT (ticker, trade_date)) FILTER (copies > 1) AS duplicate_check,
            count(*) FILTER (open + high + low + close + volume IS NULL) AS null_check,
            count(*) FILTER (least(open, high, low, close) <= 0) AS price_check,
            count(*) FILTER (greatest(open, low, close) > high OR least(open, close) < low)
                AS range_check,
            count(*) FILTER (volume <= 0) AS volume_check,
            count(*) FILTER (trade_date NOT IN ($trading_sessions)) AS calendar_check,
            ((max(trade_date) + 3 >= DATE '2026-07-06') IS NOT TRUE)::BIGINT AS data_is_up_to_date
        FROM (SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS copies FROM stock_prices)
    ) ON COLUMNS(*) INTO NAME test_name VALUE failures
)
