-- Failures per test on `mart`, as of the date in `today`.
UNPIVOT (
    SELECT
        count(DISTINCT (ticker, trade_date)) FILTER (copies > 1) AS duplicate_check,
        count(*) FILTER (ticker IS NULL OR trade_date IS NULL OR close IS NULL) AS null_check,
        count(*) FILTER (return_20d NOT BETWEEN -1 AND 5 OR return_50d NOT BETWEEN -1 AND 10)
            AS valid_values,
        count(*) FILTER (volume <= 0) AS volume_check,
        ((max(trade_date) + 3 >= (FROM today)) IS NOT TRUE)::BIGINT AS data_is_up_to_date
    FROM (SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS copies FROM mart)
) ON COLUMNS(*) INTO NAME test_name VALUE failures
