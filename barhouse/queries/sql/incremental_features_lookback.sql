WITH target AS (WITH bars AS ($earlier_fact) $mart_of_bars),
fresh AS (
    WITH bars AS (
        FROM ($extended_fact)
        WHERE (trade_date + 120 < (SELECT max(trade_date) FROM target)) IS NOT TRUE
    )
    FROM ($mart_of_bars) WHERE vol_20d IS NOT NULL AND avg_volume_20d IS NOT NULL
)
FROM ($mart_upserted)
