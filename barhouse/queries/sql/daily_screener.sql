WITH mart AS ($mart_stock_features)
$screen_of_mart
