-- Each holding at each year end of its account, matched anew from the legs up to that year.
WITH known AS (
    SELECT *, sum(abs(quantity)) OVER (
               PARTITION BY account_id, tax_year, symbol, currency, quantity > 0 ORDER BY step DESC
           ) - abs(quantity) AS later,
           sum(quantity) OVER (PARTITION BY account_id, tax_year, symbol, currency) AS held
    FROM account_stock_legs
    JOIN (SELECT DISTINCT account_id, tax_year FROM statements) USING (account_id)
    WHERE year(trade_ts) <= tax_year
), holdings AS (
    SELECT account_id, tax_year, symbol, currency, held,
           sum(least(abs(quantity), abs(held) - later) * (price::DOUBLE * quantity - fee) / rate / abs(quantity))
           AS cost_eur
    FROM known
    WHERE sign(quantity) = sign(held) AND later < abs(held)
    GROUP BY ALL
), marked AS (
    SELECT *,
           (SELECT max_by({price: price, day: trade_ts::DATE}, (trade_ts, statement_id, line_no))
            FROM account_stock_legs l
            WHERE l.symbol = h.symbol AND l.currency = h.currency AND year(trade_ts) <= h.tax_year) AS mark,
           (SELECT max_by(rate, rate_date) FROM fx_daily_rates r
            WHERE r.currency = h.currency AND year(rate_date) <= h.tax_year) AS last_rate
    FROM holdings h
)
SELECT account_id, tax_year, symbol, currency, held, mark.price AS mark_price, mark.day AS mark_date, cost_eur,
       held::DOUBLE * mark.price / if(currency = 'EUR', 1, last_rate) AS value_eur,
       value_eur - cost_eur AS unrealized_eur
FROM marked
