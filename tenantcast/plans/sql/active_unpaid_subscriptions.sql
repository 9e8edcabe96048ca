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
          FROM subscriptions)) e USING (subscription_id))
SELECT t.subscription_id, t.tenant_id, t.provider_id, t.effective_date, t.term_end
FROM terms t
WHERE t.subscriber_id IS NOT NULL AND rtrim(t.subscriber_id) <> '' AND t.is_active
  AND t.provider_id IN (SELECT provider_id FROM providers)
  AND NOT EXISTS (SELECT 1 FROM payments p
                  WHERE p.subscription_id = t.subscription_id
                    AND p.payment_id IS NOT NULL AND rtrim(p.payment_id) <> ''
                    AND p.payment_date >= DATE '${month_start}' AND p.payment_date < DATE '${next_month_start}')
