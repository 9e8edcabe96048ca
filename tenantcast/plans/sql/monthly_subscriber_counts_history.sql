WITH months AS (
  SELECT CAST(DATE '${first_month}-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS mstart
  FROM range(0, ${month_count}) t(i)),
m AS (SELECT mstart, last_day(mstart) AS today, CAST(mstart + INTERVAL 1 MONTH AS DATE) AS mnext FROM months),
t AS (
  SELECT s.*, CASE WHEN term IS NULL OR regexp_extract(term, '^\s*([+-]?\d+)', 1) = '' THEN 0
                   ELSE TRY_CAST(regexp_extract(term, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS tm
  FROM subscriptions s),
e AS (
  SELECT *, CASE WHEN effective_date IS NOT NULL AND tm IS NOT NULL
                  AND year(effective_date) * 12 + month(effective_date) - 1 + tm BETWEEN 12 AND 119999
                 THEN CAST(effective_date + to_months(CAST(tm AS INTEGER)) AS DATE) END AS term_end
  FROM t),
q AS (
  SELECT m.mstart, e.subscription_id, COALESCE(e.tenant_id, 0) AS tenant_id,
         p.provider_name || ' ' || e.product_type AS subscription_level
  FROM m, e JOIN providers p ON e.provider_id = p.provider_id
  WHERE (e.subscriber_id IS NOT NULL AND rtrim(e.subscriber_id) <> '' AND e.effective_date IS NOT NULL
         AND ((e.effective_date >= m.mstart AND e.effective_date < m.mnext)
              OR (e.term_end IS NOT NULL AND m.today < e.term_end)))
     OR EXISTS (SELECT 1 FROM payments pay WHERE pay.subscription_id = e.subscription_id
                AND pay.payment_id IS NOT NULL AND rtrim(pay.payment_id) <> ''
                AND pay.payment_date >= m.mstart AND pay.payment_date < m.mnext))
SELECT strftime(mstart, '%Y-%m') AS month, tenant_id, min(subscription_level) AS subscription_level,
       count(DISTINCT subscription_id) AS subscriptions
FROM q GROUP BY mstart, tenant_id, lower(rtrim(subscription_level))
