-- Weekly cash once all entries have arrived.
SELECT date_trunc('week', e.cash_date)::DATE AS week_start, e.section, e.currency, count(*) AS entries,
       count(*) FILTER (sent_at::DATE - e.cash_date > 7) AS late_entries,
       sum(greatest(amount_eur, 0)) AS received_eur, sum(least(amount_eur, 0)) AS paid_eur
FROM cash_entries_in_eur e
JOIN distinct_entries USING (statement_id, line_no)
GROUP BY ALL
