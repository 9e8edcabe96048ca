WITH loads AS (
    SELECT 'campaign_customers' AS source_table, tenant_id, load_date_time, count(*) AS rows
    FROM (SELECT DISTINCT * FROM campaign_customers) GROUP BY ALL
    UNION ALL
    SELECT 'mailing_list', tenant_id, load_date_time, count(*) FROM (SELECT DISTINCT * FROM mailing_list) GROUP BY ALL),
usual AS (
    SELECT *, CASE WHEN count(*) OVER before >= 3 THEN (median(rows) OVER before)::DOUBLE END AS usual_rows
    FROM loads
    WINDOW before AS (PARTITION BY source_table, tenant_id ORDER BY load_date_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN usual_rows IS NULL THEN 'NEW' WHEN rows < usual_rows / 2 THEN 'SMALL'
               WHEN rows > usual_rows * 2 THEN 'LARGE' ELSE 'OK' END AS verdict
FROM usual
