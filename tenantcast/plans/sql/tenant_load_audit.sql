WITH src AS (
  SELECT 'campaign_customers' AS source_table, tenant_id, load_date_time FROM campaign_customers
  UNION ALL SELECT 'mailing_list', tenant_id, load_date_time FROM mailing_list),
d AS (
  SELECT source_table, tenant_id, CAST(load_date_time AS DATE) AS load_day, count(DISTINCT load_date_time) AS loads,
         count(*) AS rows, min(load_date_time) AS first_load, max(load_date_time) AS last_load
  FROM src GROUP BY ALL)
SELECT d.*, (SELECT count(*) FROM src s WHERE s.source_table = d.source_table AND s.tenant_id = d.tenant_id
             AND s.load_date_time = d.last_load) AS last_load_rows
FROM d
