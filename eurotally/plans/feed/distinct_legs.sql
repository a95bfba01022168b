-- Each leg of the feed once.
SELECT DISTINCT * FROM trade_legs
