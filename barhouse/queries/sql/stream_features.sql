$mart_stock_features
