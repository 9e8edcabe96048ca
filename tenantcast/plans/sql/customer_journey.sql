WITH customers AS (
    SELECT tenant_id, customer_key, min(data_load_date) AS converted_at
    FROM prospect_customer_map WHERE customer_key IS NOT NULL GROUP BY ALL)
SELECT tenant_id, customer_key,
       (SELECT min(p.data_load_date) FROM prospects p JOIN prospect_customer_map m USING (tenant_id, prospect_key)
        WHERE m.tenant_id = c.tenant_id AND m.customer_key = c.customer_key) AS prospect_since,
       converted_at,
       (SELECT min(load_date_time) FROM mailing_list l WHERE l.tenant_id = c.tenant_id
        AND l.customer_key = c.customer_key AND load_date_time >= converted_at) AS first_mailed_at,
       (SELECT count(DISTINCT list_id) FROM mailing_list l WHERE l.tenant_id = c.tenant_id
        AND l.customer_key = c.customer_key AND load_date_time >= converted_at) AS lists,
       (SELECT min(load_date_time) FROM campaign_customers w WHERE w.tenant_id = c.tenant_id
        AND w.customer_key = c.customer_key AND cm_welcome = 1 AND load_date_time >= converted_at) AS first_welcome_at
FROM customers c
