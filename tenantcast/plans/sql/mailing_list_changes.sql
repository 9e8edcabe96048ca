WITH cur AS (
  SELECT tenant_id, max(load_date_time) AS l FROM mailing_list
  WHERE CAST(load_date_time AS DATE) = DATE '${today}' GROUP BY tenant_id),
b AS (
  SELECT c.tenant_id, c.l, (SELECT max(m.load_date_time) FROM mailing_list m
                            WHERE m.tenant_id = c.tenant_id AND m.load_date_time < c.l) AS p
  FROM cur c),
lm AS (SELECT DISTINCT m.tenant_id, m.list_id, m.customer_key FROM mailing_list m JOIN b
       ON m.tenant_id = b.tenant_id AND m.load_date_time = b.l WHERE m.customer_key IS NOT NULL),
pm AS (SELECT DISTINCT m.tenant_id, m.list_id, m.customer_key FROM mailing_list m JOIN b
       ON m.tenant_id = b.tenant_id AND m.load_date_time = b.p WHERE m.customer_key IS NOT NULL)
SELECT x.tenant_id, x.list_id, x.customer_key, x.change, b.l AS current_load, b.p AS previous_load
FROM (SELECT *, 'ADDED' AS change FROM (SELECT * FROM lm EXCEPT SELECT * FROM pm)
      UNION ALL SELECT *, 'REMOVED' FROM (SELECT * FROM pm EXCEPT SELECT * FROM lm)) x
JOIN b ON x.tenant_id = b.tenant_id
