SELECT tenant_id, lower(trim(feature_name, ' ')) AS feature, count(*) AS signups, min(active_start_date) AS since
FROM feature_signups
WHERE deleted_date IS NULL AND active_start_date IS NOT NULL AND active_start_date <= DATE '${today}'
  AND (active_end_date IS NULL OR active_end_date >= DATE '${today}')
GROUP BY ALL
