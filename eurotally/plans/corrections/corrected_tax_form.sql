-- The forms of feed statements after all corrections.
-- Read trade_correction_merge as distinct_legs.
SELECT * FROM feed_tax_form
