SELECT * FROM (
  SELECT tenant_id, prospect_key, data_load_date, 'BLANK_KEY' AS "check" FROM prospects
  WHERE rtrim(prospect_key) = ''
  UNION ALL
  SELECT tenant_id, prospect_key, data_load_date, 'BAD_MOVE_DATE' FROM prospects
  WHERE move_date IS NOT NULL AND move_date <> '0000-00-00'
    AND NOT regexp_full_match(move_date, '[0-9]{4}-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])')
  UNION ALL
  SELECT tenant_id, prospect_key, data_load_date, 'BAD_ZIP' FROM prospects
  WHERE zipcode IS NOT NULL AND NOT regexp_full_match(zipcode, '[0-9]{5}')
  UNION ALL
  SELECT tenant_id, prospect_key, data_load_date, 'BAD_EMAIL' FROM prospects
  WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+'))
