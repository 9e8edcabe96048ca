WITH r AS (
  SELECT tenant_id, 'prospects' AS t FROM prospects
  UNION ALL SELECT tenant_id, 'alt_prospects' FROM prospects_alt
  UNION ALL SELECT tenant_id, 'vendor_customers' FROM vendor_customers
  UNION ALL SELECT tenant_id, 'campaign_rows' FROM campaign_customers
  UNION ALL SELECT tenant_id, 'mailing_rows' FROM mailing_list
  UNION ALL SELECT tenant_id, 'subscriptions' FROM subscriptions)
SELECT tenant_id,
       count(*) FILTER (WHERE t = 'prospects') AS prospects,
       count(*) FILTER (WHERE t = 'alt_prospects') AS alt_prospects,
       count(*) FILTER (WHERE t = 'vendor_customers') AS vendor_customers,
       count(*) FILTER (WHERE t = 'campaign_rows') AS campaign_rows,
       count(*) FILTER (WHERE t = 'mailing_rows') AS mailing_rows,
       count(*) FILTER (WHERE t = 'subscriptions') AS subscriptions
FROM r WHERE tenant_id IS NOT NULL GROUP BY tenant_id
