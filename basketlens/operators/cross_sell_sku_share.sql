SELECT sku_share, sku_share < 100 AS passes FROM xs_share
