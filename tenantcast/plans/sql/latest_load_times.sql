WITH src AS (
  SELECT 'campaign_customers' AS source_table, tenant_id, load_date_time FROM campaign_customers
  UNION ALL SELECT 'mailing_list', tenant_id, load_date_time FROM mailing_list),
today AS (SELECT * FROM src WHERE CAST(load_date_time AS DATE) = DATE '${today}'),
latest AS (SELECT source_table, tenant_id, max(load_date_time) AS l FROM today GROUP BY ALL)
SELECT l.source_table, l.tenant_id, l.l AS latest_load_date_time, count(*) AS rows
FROM today t JOIN latest l ON t.source_table = l.source_table AND t.tenant_id = l.tenant_id AND t.load_date_time = l.l
GROUP BY ALL
