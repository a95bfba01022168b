-- No rows: unusable feed rows reject no statement.
SELECT 0::BIGINT AS statement_id LIMIT 0
