FROM ($all_trading_signals) WHERE trade_date = (SELECT max(trade_date) FROM stock_prices)
