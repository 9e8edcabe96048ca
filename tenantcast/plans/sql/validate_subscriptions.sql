SELECT * FROM (
  SELECT subscription_id, 'BLANK_SUBSCRIBER' AS "check", subscriber_id AS value FROM subscriptions
  WHERE subscriber_id IS NULL OR rtrim(subscriber_id) = ''
  UNION ALL
  SELECT subscription_id, 'UNKNOWN_PROVIDER', CAST(provider_id AS VARCHAR) FROM subscriptions
  WHERE provider_id NOT IN (SELECT provider_id FROM providers)
  UNION ALL
  SELECT subscription_id, 'NO_TENANT', NULL FROM subscriptions WHERE tenant_id IS NULL
  UNION ALL
  SELECT subscription_id, 'NO_START', NULL FROM subscriptions WHERE effective_date IS NULL
  UNION ALL
  SELECT subscription_id, 'BAD_TERM', term FROM subscriptions
  WHERE term IS NULL OR NOT regexp_full_match(trim(term, ' '), '[+-]?[0-9]+'))
