WITH cur AS (
  SELECT tenant_id, max(load_date_time) AS l FROM campaign_customers
  WHERE CAST(load_date_time AS DATE) = DATE '${today}' GROUP BY tenant_id),
b AS (
  SELECT c.tenant_id, c.l, (SELECT max(m.load_date_time) FROM campaign_customers m
                            WHERE m.tenant_id = c.tenant_id AND m.load_date_time < c.l) AS p
  FROM cur c),
st AS (
  SELECT c.tenant_id, c.customer_key, c.load_date_time,
         max(cm_birthday) AS cm_birthday, max(cm_anniversary) AS cm_anniversary, max(cm_welcome) AS cm_welcome,
         max(cm_adoption) AS cm_adoption, max(cm_retention) AS cm_retention,
         max(cm_cross_sell_email) AS cm_cross_sell_email, max(cm_cross_sell_direct) AS cm_cross_sell_direct,
         max(cm_cross_sell_win_back) AS cm_cross_sell_win_back, max(cm_cross_sell_protect) AS cm_cross_sell_protect
  FROM campaign_customers c GROUP BY ALL),
cs AS (SELECT st.* FROM st JOIN b ON st.tenant_id = b.tenant_id AND st.load_date_time = b.l),
ps AS (SELECT st.* FROM st JOIN b ON st.tenant_id = b.tenant_id AND st.load_date_time = b.p),
u AS (
  SELECT c.tenant_id, c.customer_key,
         unnest([{'flag': 'cm_birthday', 'p': p.cm_birthday, 'c': c.cm_birthday},
                 {'flag': 'cm_anniversary', 'p': p.cm_anniversary, 'c': c.cm_anniversary},
                 {'flag': 'cm_welcome', 'p': p.cm_welcome, 'c': c.cm_welcome},
                 {'flag': 'cm_adoption', 'p': p.cm_adoption, 'c': c.cm_adoption},
                 {'flag': 'cm_retention', 'p': p.cm_retention, 'c': c.cm_retention},
                 {'flag': 'cm_cross_sell_email', 'p': p.cm_cross_sell_email, 'c': c.cm_cross_sell_email},
                 {'flag': 'cm_cross_sell_direct', 'p': p.cm_cross_sell_direct, 'c': c.cm_cross_sell_direct},
                 {'flag': 'cm_cross_sell_win_back', 'p': p.cm_cross_sell_win_back, 'c': c.cm_cross_sell_win_back},
                 {'flag': 'cm_cross_sell_protect', 'p': p.cm_cross_sell_protect, 'c': c.cm_cross_sell_protect}]) AS x
  FROM cs c JOIN ps p ON c.tenant_id = p.tenant_id AND c.customer_key = p.customer_key)
SELECT tenant_id, customer_key, x.flag AS flag, x.p AS previous_value, x.c AS current_value
FROM u WHERE x.p IS DISTINCT FROM x.c
