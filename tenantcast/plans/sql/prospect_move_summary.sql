SELECT tenant_id,
       CASE WHEN move_date IS NULL OR move_date = '0000-00-00' OR NOT regexp_matches(move_date, '^\d{4}-\d{2}') THEN NULL
            ELSE substr(move_date, 1, 4) || substr(move_date, 6, 2) END AS move_month,
       count(*) AS rows, count(*) FILTER (WHERE move_flag = 'Y') AS movers
FROM prospects GROUP BY ALL
