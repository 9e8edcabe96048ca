SELECT tenant_id, regexp_replace(trim(upper(address_1), ' '), ' +', ' ', 'g') AS address_norm, zipcode,
       count(DISTINCT customer_key) AS customers
FROM vendor_customers WHERE address_1 IS NOT NULL AND zipcode IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT customer_key) >= 2
