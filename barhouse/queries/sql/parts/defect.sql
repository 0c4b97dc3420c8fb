CASE
    WHEN ticker IS NULL OR trade_date IS NULL THEN 'no_key'
    WHEN $is_empty THEN 'empty'
    WHEN NOT $is_complete THEN 'incomplete'
END
