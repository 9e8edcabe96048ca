WITH cc_latest AS (
  SELECT tenant_id, max(load_date_time) AS l FROM campaign_customers
  WHERE CAST(load_date_time AS DATE) = DATE '${today}' GROUP BY tenant_id),
ml_latest AS (
  SELECT tenant_id, max(load_date_time) AS l FROM mailing_list
  WHERE CAST(load_date_time AS DATE) = DATE '${today}' GROUP BY tenant_id),
counts AS (
  SELECT 'prospects_layout' AS dataset, tenant_id, count(*) AS rows FROM prospects GROUP BY tenant_id
  UNION ALL SELECT 'alt_prospects_layout', tenant_id, count(*) FROM prospects_alt GROUP BY tenant_id
  UNION ALL SELECT 'vendor_customers_layout', tenant_id, count(*) FROM vendor_customers GROUP BY tenant_id
  UNION ALL SELECT 'prospect_customer_crosswalk', tenant_id, count(*) FROM prospect_customer_map GROUP BY tenant_id
  UNION ALL SELECT 'campaign_customer_snapshot', c.tenant_id, count(*) FROM campaign_customers c
            JOIN cc_latest l ON c.tenant_id = l.tenant_id AND c.load_date_time = l.l GROUP BY c.tenant_id
  UNION ALL SELECT 'mailing_list_snapshot', m.tenant_id, count(*) FROM mailing_list m
            JOIN ml_latest l ON m.tenant_id = l.tenant_id AND m.load_date_time = l.l GROUP BY m.tenant_id),
catalog AS (SELECT DISTINCT ON (export_key, step) export_key, step, export_name, dataset FROM export_catalog)
SELECT c.export_key, c.step, c.export_name, c.dataset, n.tenant_id, n.rows
FROM catalog c JOIN counts n ON c.dataset = n.dataset
