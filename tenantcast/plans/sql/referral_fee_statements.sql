WITH counted AS (
  SELECT DISTINCT payment_id, subscription_id, payment_date, amount, posted_at
  FROM payments WHERE trim(payment_id, ' ') <> '' AND payment_date IS NOT NULL
), fees AS (
  SELECT strftime(posted_at, '%Y-%m') AS statement_month, coalesce(s.tenant_id, 0) AS tenant_id, provider_id,
         CAST(amount * referral_rate AS DECIMAL(28, 6)) AS fee,
         coalesce(strftime(payment_date, '%Y-%m') < strftime(posted_at, '%Y-%m'), false) AS late
  FROM counted JOIN subscriptions s USING (subscription_id) JOIN providers USING (provider_id)
)
SELECT statement_month, tenant_id, provider_id, count(*) AS payments, count(*) FILTER (WHERE fee IS NULL) AS unpriced,
       CAST(coalesce(sum(fee) FILTER (WHERE NOT late), 0) AS DECIMAL(28, 6)) AS current_fees,
       CAST(coalesce(sum(fee) FILTER (WHERE late), 0) AS DECIMAL(28, 6)) AS late_fees
FROM fees GROUP BY ALL
