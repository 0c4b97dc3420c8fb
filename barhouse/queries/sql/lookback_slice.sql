FROM ($extended_fact)
WHERE (trade_date + 50 < (SELECT max(trade_date) FROM ($earlier_fact))) IS NOT TRUE
