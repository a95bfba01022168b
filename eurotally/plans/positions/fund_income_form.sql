-- Each fund holding's yearly distributions, advance lump sum and gains, from what is left of each purchase.
WITH funds AS (
    SELECT symbol FROM instruments WHERE kind IN ('fund', 'reit')
), base_rates(calendar_year, base_rate) AS (
    VALUES (2018, 0.0087), (2019, 0.0052), (2020, 0.0007)
), paid AS (
    SELECT account_id, symbol, currency, year(cash_date) AS calendar_year, sum(amount_eur) AS amount_eur
    FROM cash_entries_in_eur
    JOIN funds USING (symbol)
    JOIN statements USING (statement_id)
    WHERE section = 'Dividends' AND account_id IS NOT NULL
    GROUP BY ALL
), fund_legs AS (
    SELECT * FROM account_stock_legs JOIN funds USING (symbol)
), pairs AS (
    SELECT g.*, year(greatest(b.trade_ts, s.trade_ts)) AS closed_year
    FROM fifo_stock_gains g
    JOIN fund_legs b ON (b.statement_id, b.line_no) = (buy_statement_id, buy_line_no)
    JOIN fund_legs s ON (s.statement_id, s.line_no) = (sell_statement_id, sell_line_no)
), unit_values AS (
    SELECT symbol, l.currency, year_end,
           max_by(price, (trade_ts, statement_id, line_no))::DOUBLE / if(l.currency = 'EUR', 1, (
               SELECT max_by(r.rate, rate_date) FROM fx_daily_rates r
               WHERE r.currency = l.currency AND year(rate_date) <= year_end
           )) AS unit_eur
    FROM fund_legs l
    JOIN range(2017, 2021) AS years(year_end) ON year(trade_ts) <= year_end
    GROUP BY symbol, l.currency, year_end
), remainders AS (
    SELECT b.*, calendar_year, base_rate, quantity - (
               SELECT coalesce(sum(p.quantity), 0) FROM pairs p
               WHERE buy_statement_id = b.statement_id AND buy_line_no = b.line_no AND closed_year <= calendar_year
           ) AS units
    FROM fund_legs b
    JOIN base_rates ON year(trade_ts) <= calendar_year
), held AS (
    SELECT *, sum(units) OVER (PARTITION BY account_id, symbol, currency, calendar_year) AS all_units
    FROM remainders
    WHERE units > 0
), accrued AS (
    SELECT h.*,
           if(p.unit_eur IS NULL, 0, greatest(0, least(
               0.7 * base_rate * p.unit_eur - coalesce(amount_eur, 0) / all_units, m.unit_eur - p.unit_eur
           ))) * if(year(trade_ts) = h.calendar_year, (13 - month(trade_ts)) / 12, 1) AS per_unit
    FROM held h
    LEFT JOIN paid USING (account_id, symbol, currency, calendar_year)
    LEFT JOIN unit_values m ON (m.symbol, m.currency, m.year_end) = (h.symbol, h.currency, h.calendar_year)
    LEFT JOIN unit_values p ON (p.symbol, p.currency, p.year_end) = (h.symbol, h.currency, h.calendar_year - 1)
), parts(account_id, symbol, currency, calendar_year, distributed, advance, gain) AS (
    SELECT account_id, symbol, currency, calendar_year, amount_eur, 0, 0 FROM paid
    UNION ALL
    SELECT account_id, symbol, currency, calendar_year, 0, units * per_unit, 0 FROM accrued
    UNION ALL
    SELECT account_id, symbol, currency, closed_year, 0, 0, gain_eur - quantity * (
               SELECT coalesce(sum(per_unit), 0) FROM accrued
               WHERE statement_id = buy_statement_id AND line_no = buy_line_no AND calendar_year < closed_year
           )
    FROM pairs
)
SELECT account_id, symbol, currency, calendar_year::INTEGER AS calendar_year, sum(distributed) AS distributions_eur,
       sum(advance) AS advance_eur, sum(gain) AS gain_eur
FROM parts
GROUP BY ALL
