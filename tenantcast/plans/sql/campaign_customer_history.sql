WITH st AS (
  SELECT tenant_id, customer_key, load_date_time,
         max(cm_birthday) AS cm_birthday, max(cm_anniversary) AS cm_anniversary, max(cm_welcome) AS cm_welcome,
         max(cm_adoption) AS cm_adoption, max(cm_retention) AS cm_retention,
         max(cm_cross_sell_email) AS cm_cross_sell_email, max(cm_cross_sell_direct) AS cm_cross_sell_direct,
         max(cm_cross_sell_win_back) AS cm_cross_sell_win_back, max(cm_cross_sell_protect) AS cm_cross_sell_protect
  FROM campaign_customers GROUP BY ALL),
marked AS (
  SELECT *, lag([cm_birthday, cm_anniversary, cm_welcome, cm_adoption, cm_retention, cm_cross_sell_email,
                 cm_cross_sell_direct, cm_cross_sell_win_back, cm_cross_sell_protect])
              OVER (PARTITION BY tenant_id, customer_key ORDER BY load_date_time) AS prev,
            row_number() OVER (PARTITION BY tenant_id, customer_key ORDER BY load_date_time) AS rn
  FROM st),
v AS (
  SELECT * FROM marked
  WHERE rn = 1 OR prev IS DISTINCT FROM [cm_birthday, cm_anniversary, cm_welcome, cm_adoption, cm_retention,
        cm_cross_sell_email, cm_cross_sell_direct, cm_cross_sell_win_back, cm_cross_sell_protect])
SELECT tenant_id, customer_key, load_date_time AS valid_from,
       lead(load_date_time) OVER (PARTITION BY tenant_id, customer_key ORDER BY load_date_time) AS valid_to,
       lead(load_date_time) OVER (PARTITION BY tenant_id, customer_key ORDER BY load_date_time) IS NULL AS is_current,
       cm_birthday, cm_anniversary, cm_welcome, cm_adoption, cm_retention, cm_cross_sell_email,
       cm_cross_sell_direct, cm_cross_sell_win_back, cm_cross_sell_protect
FROM v
