-- Each cash entry of the feed once.
SELECT DISTINCT * FROM cash_entries
