-- The five lines of the form, without CFD trades.
SELECT statement_id, unnest(['Line 18', 'Line 19', 'Line 20', 'Line 22', 'Line 23']) AS name,
       unnest([
           interest_received + domestic_options,
           stock_profit + stock_loss + other_loss + option_profit - domestic_options + dividends - domestic_dividends,
           stock_profit,
           other_loss,
           stock_loss
       ]) AS value
FROM (SELECT *, if(has_options, futures_loss + option_loss, 0) AS other_loss FROM tax_form_terms)
