WITH d AS (SELECT DISTINCT * FROM prospects)
SELECT tenant_id, branch_id, count(DISTINCT prospect_key) AS prospects,
       avg(CAST(distance_to_branch AS DOUBLE)) AS avg_distance, avg(CAST(score AS DOUBLE)) AS avg_score
FROM d GROUP BY ALL
