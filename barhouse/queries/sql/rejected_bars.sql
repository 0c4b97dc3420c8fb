SELECT DISTINCT bar_id, run_id, ticker, trade_date, $defect AS reason,
    concat_ws(
        ',', if(isfinite(open), NULL, 'open'), if(isfinite(high), NULL, 'high'),
        if(isfinite(low), NULL, 'low'), if(isfinite(close), NULL, 'close'),
        if(isfinite(volume), NULL, 'volume')
    ) AS bad_fields
FROM vendor_bars
WHERE NOT $is_storable
