-- The form of each feed statement that has usable rows.
-- Read trade_legs_in_eur as trade_ledger_load.
-- Read cash_entries_in_eur as cash_ledger_load.
-- Read feed_round_trips as round_trip_report.
-- Read no_statements as rejected_lines.
SELECT * FROM tax_form
