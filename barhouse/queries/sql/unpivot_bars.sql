WITH members AS (
    SELECT frame_id, trade_date, unnest(map_entries(payload::JSON::MAP(VARCHAR, JSON))) AS member
    FROM (SELECT DISTINCT * FROM vendor_frames)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
)
SELECT frame_id, ticker, trade_date,
    v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume
FROM (
    SELECT *, member.key AS ticker, [
        if(json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(x AS DOUBLE), NULL)
        FOR x IN json_extract(member.value, ['Open', 'High', 'Low', 'Close', 'Volume'])
    ] AS v
    FROM members
)
WHERE list_count(v) > 0
