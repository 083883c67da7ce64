WITH days AS (
    SELECT store_code, transaction_date, round(revenue * 100)::BIGINT AS revenue_cents FROM ${store_trading_days}
), centred AS (
    SELECT *, median(revenue_cents) OVER (PARTITION BY store_code, weekday(transaction_date)) AS median_cents FROM days
)
SELECT
    *,
    median(abs(revenue_cents - median_cents)) OVER peers AS mad_cents,
    (revenue_cents - median_cents) / mad_cents AS score
FROM centred
WINDOW peers AS (PARTITION BY store_code, weekday(transaction_date))
QUALIFY count(*) OVER peers >= 8 AND mad_cents > 0 AND abs(revenue_cents - median_cents) > 5 * mad_cents
