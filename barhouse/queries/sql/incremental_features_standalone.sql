WITH target AS (WITH bars AS ($earlier_fact) $mart_of_bars),
fresh AS (
    WITH bars AS (
        FROM ($extended_fact) WHERE trade_date + 60 >= (SELECT max(trade_date) FROM target)
    )
    $mart_of_bars
)
FROM ($mart_upserted)
