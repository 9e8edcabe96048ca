SELECT payment_id, subscription_id, payment_date, amount, posted_at, count(*) AS copies
FROM payments p
WHERE p.subscription_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = p.subscription_id)
GROUP BY ALL
