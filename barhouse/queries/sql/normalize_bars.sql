SELECT $stored_columns, fetched_at AS run_ts, bar_id
FROM (SELECT DISTINCT * FROM vendor_bars WHERE $is_storable)
