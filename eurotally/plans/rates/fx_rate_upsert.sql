-- The rate table with the latest quote of each currency and day put in.
WITH winners AS (
    SELECT *
    FROM fx_bulletin_load
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC, bulletin_id DESC) = 1
)
SELECT currency, rate_date, coalesce(w.rate, s.rate) AS rate, w.bulletin_id,
       CASE WHEN s.currency IS NULL THEN 'inserted'
            WHEN w.rate IS NOT NULL AND w.rate IS DISTINCT FROM s.rate THEN 'updated'
            ELSE 'kept' END AS change
FROM fx_rates s
FULL JOIN winners w USING (currency, rate_date)
