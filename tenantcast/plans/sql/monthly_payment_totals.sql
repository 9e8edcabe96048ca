WITH d AS (
  SELECT DISTINCT payment_id, subscription_id, payment_date, amount, posted_at FROM payments
  WHERE payment_id IS NOT NULL AND rtrim(payment_id) <> '' AND payment_date IS NOT NULL)
SELECT COALESCE(s.tenant_id, 0) AS tenant_id, strftime(d.payment_date, '%Y-%m') AS month,
       count(*) AS payments, CAST(sum(d.amount) AS DECIMAL(22,2)) AS amount
FROM d JOIN subscriptions s USING (subscription_id)
GROUP BY ALL
