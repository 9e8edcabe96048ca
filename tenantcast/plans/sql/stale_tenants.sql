WITH src AS (
  SELECT 'campaign_customers' AS source_table, tenant_id, load_date_time FROM campaign_customers
  UNION ALL SELECT 'mailing_list', tenant_id, load_date_time FROM mailing_list)
SELECT source_table, tenant_id,
       max(load_date_time) FILTER (WHERE load_date_time < TIMESTAMP '${today} 00:00:00') AS last_load_date_time,
       CAST(DATE '${today}' - CAST(max(load_date_time) FILTER (WHERE load_date_time < TIMESTAMP '${today} 00:00:00') AS DATE) AS INTEGER) AS days_since
FROM src GROUP BY ALL
HAVING count(*) FILTER (WHERE CAST(load_date_time AS DATE) = DATE '${today}') = 0
