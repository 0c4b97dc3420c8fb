WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM ($watchlist_correlations) WHERE correlation >= 0.8
),
reach (ticker, other) AS (
    SELECT ticker, ticker FROM stock_prices
    UNION
    SELECT ticker, there FROM reach JOIN links ON here = other
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size FROM reach GROUP BY ALL
