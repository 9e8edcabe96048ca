SELECT p.tenant_id, p.prospect_key, count(*) AS rows, max(p.data_load_date) AS last_data_load_date
FROM prospects p
WHERE NOT EXISTS (SELECT 1 FROM prospect_customer_map m
                  WHERE m.tenant_id = p.tenant_id AND m.prospect_key = p.prospect_key)
GROUP BY ALL
