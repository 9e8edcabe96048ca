WITH a AS (SELECT tenant_id, master_person_id, count(DISTINCT prospect_key) AS primary_keys
           FROM prospects WHERE master_person_id IS NOT NULL GROUP BY ALL),
b AS (SELECT tenant_id, master_person_id, count(DISTINCT prospect_key) AS alt_keys
      FROM prospects_alt WHERE master_person_id IS NOT NULL GROUP BY ALL)
SELECT a.tenant_id, a.master_person_id, a.primary_keys, b.alt_keys,
       EXISTS (SELECT 1 FROM vendor_customers c WHERE c.tenant_id = a.tenant_id
               AND c.master_person_id = a.master_person_id) AS is_customer
FROM a JOIN b USING (tenant_id, master_person_id)
