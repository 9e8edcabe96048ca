SELECT provider_id, count(*) AS subscriptions, count(DISTINCT tenant_id) AS tenants,
       min(effective_date) AS first_effective_date, max(effective_date) AS last_effective_date
FROM subscriptions
WHERE provider_id NOT IN (SELECT provider_id FROM providers)
GROUP BY provider_id
