WITH latest AS (
  SELECT tenant_id, max(load_date_time) AS l FROM mailing_list
  WHERE CAST(load_date_time AS DATE) = DATE '${today}' GROUP BY tenant_id)
SELECT m.tenant_id, m.list_id, min(replace(m.list_name, '[Entity]', '')) AS list_name,
       count(DISTINCT m.customer_key) AS members
FROM mailing_list m JOIN latest ON m.tenant_id = latest.tenant_id AND m.load_date_time = latest.l
GROUP BY ALL
