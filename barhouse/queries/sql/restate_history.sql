WITH target AS ($current_bars),
batch AS (
    SELECT $stored_columns, fetched_at AS run_ts
    FROM (FROM ($unpivot_bars) WHERE $is_complete)
    JOIN (SELECT DISTINCT frame_id, fetched_at FROM vendor_frames) USING (frame_id)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, frame_id DESC
    ) = 1
)
$upserted
