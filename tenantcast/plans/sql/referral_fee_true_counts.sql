WITH terms AS (
  SELECT s.*, COALESCE(s.effective_date IS NOT NULL AND (
           (s.effective_date >= DATE '${month_start}' AND s.effective_date < DATE '${next_month_start}')
           OR (e.term_end IS NOT NULL AND DATE '${today}' < e.term_end)), false) AS is_active, e.term_end
  FROM subscriptions s JOIN (
    SELECT subscription_id,
           CASE WHEN effective_date IS NOT NULL AND tm IS NOT NULL
                 AND year(effective_date) * 12 + month(effective_date) - 1 + tm BETWEEN 12 AND 119999
                THEN CAST(effective_date + to_months(CAST(tm AS INTEGER)) AS DATE) END AS term_end
    FROM (SELECT subscription_id, effective_date,
                 CASE WHEN term IS NULL OR regexp_extract(term, '^\s*([+-]?\d+)', 1) = '' THEN 0
                      ELSE TRY_CAST(regexp_extract(term, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS tm
          FROM subscriptions)) e USING (subscription_id)),
qualifying AS (
  SELECT t.* FROM terms t
  WHERE (t.subscriber_id IS NOT NULL AND rtrim(t.subscriber_id) <> '' AND t.is_active)
     OR t.subscription_id IN (SELECT subscription_id FROM payments
                              WHERE payment_id IS NOT NULL AND rtrim(payment_id) <> ''
                                AND payment_date >= DATE '${month_start}' AND payment_date < DATE '${next_month_start}')),
rows AS (
  SELECT COALESCE(q.tenant_id, 0) AS tenant_id, p.provider_reference, p.provider_name,
         q.product_type, p.provider_name || ' ' || q.product_type AS subscription_level, p.referral_rate,
         q.subscription_id
  FROM qualifying q JOIN providers p ON q.provider_id = p.provider_id)
SELECT '${month_end}' AS period_date, tenant_id, min(subscription_level) AS subscription_level,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS quantity, '${as_of}' AS file_creation_date_time
FROM rows
GROUP BY tenant_id, lower(rtrim(subscription_level))
