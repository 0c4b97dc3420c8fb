-- Marks the rows of `compared` in which the stored value `have` is not the expected `want`.
SELECT *,
    NOT missing AND coalesce(
        abs(have - want) > 1e-6 * greatest(1, abs(want)), have IS DISTINCT FROM want
    ) AS wrong
FROM compared
