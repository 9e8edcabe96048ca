WITH v AS (
  SELECT payment_id, subscription_id, payment_date, amount, posted_at, count(*) AS n
  FROM payments WHERE payment_id IS NOT NULL AND rtrim(payment_id) <> '' GROUP BY ALL)
SELECT payment_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM v GROUP BY payment_id HAVING sum(n) > 1
