(timezone('America/New_York', fetched_at) >= trade_date + TIME '16:00')
