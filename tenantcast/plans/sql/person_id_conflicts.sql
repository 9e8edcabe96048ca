WITH r AS (
  SELECT tenant_id, master_person_id, vendor_person_id FROM prospects
  UNION ALL SELECT tenant_id, master_person_id, vendor_person_id FROM vendor_customers)
SELECT tenant_id, master_person_id, count(DISTINCT vendor_person_id) AS vendor_ids,
       min(vendor_person_id) AS min_vendor_person_id, max(vendor_person_id) AS max_vendor_person_id,
       count(*) AS rows
FROM r WHERE master_person_id IS NOT NULL AND vendor_person_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT vendor_person_id) > 1
