WITH t AS (
  SELECT subscription_id, effective_date,
         CASE WHEN term IS NULL OR regexp_extract(term, '^\s*([+-]?\d+)', 1) = '' THEN 0
              ELSE TRY_CAST(regexp_extract(term, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS term_months
  FROM subscriptions),
e AS (
  SELECT *, CASE WHEN effective_date IS NOT NULL AND term_months IS NOT NULL
                  AND year(effective_date) * 12 + month(effective_date) - 1 + term_months BETWEEN 12 AND 119999
                 THEN CAST(effective_date + to_months(CAST(term_months AS INTEGER)) AS DATE) END AS term_end
  FROM t),
a AS (
  SELECT *, COALESCE(effective_date IS NOT NULL AND (
              (effective_date >= DATE '${month_start}' AND effective_date < DATE '${next_month_start}')
              OR (term_end IS NOT NULL AND DATE '${today}' < term_end)), false) AS is_active
  FROM e)
SELECT subscription_id, term_months, term_end, is_active,
       CASE WHEN is_active THEN 'ACTIVE' ELSE 'INACTIVE' END AS current_status
FROM a
