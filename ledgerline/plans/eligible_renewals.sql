WITH eligible AS (
  SELECT * FROM renewal_plan
  WHERE type IN ('продление1', 'продление2') AND product IN ('premium_norm', 'premium_lite', 'reputation'))
SELECT * FROM eligible
