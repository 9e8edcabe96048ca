WITH g AS (SELECT tenant_id, prospect_key, customer_key, count(*) AS rows FROM prospect_customer_map GROUP BY ALL),
f AS (
  SELECT g.*,
         NOT EXISTS (SELECT 1 FROM prospects p WHERE p.tenant_id = g.tenant_id AND p.prospect_key = g.prospect_key) AS missing_prospect,
         g.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM vendor_customers c
              WHERE c.tenant_id = g.tenant_id AND c.customer_key = g.customer_key) AS missing_customer
  FROM g)
SELECT tenant_id, prospect_key, customer_key, missing_prospect, missing_customer, rows
FROM f WHERE missing_prospect OR missing_customer
