SELECT * FROM day_replaced
