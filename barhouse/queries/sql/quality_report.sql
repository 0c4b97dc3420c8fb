WITH mart AS ($mart_stock_features), today AS (SELECT DATE '2026-07-03')
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM ($checks_of_mart)
