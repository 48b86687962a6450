WITH eligible AS (
  SELECT * FROM renewal_plan
  WHERE type IN ('продление1', 'продление2') AND product IN ('premium_norm', 'premium_lite', 'reputation')),
marks AS (
  SELECT pm_id, CAST(date_trunc('month', ts_from) AS DATE) AS month, org_id, 1 AS s, 0 AS e FROM eligible WHERE pm_id IS NOT NULL
  UNION ALL
  SELECT pm_id, CAST(date_trunc('month', ts_to) AS DATE), org_id, 0, 1 FROM eligible WHERE pm_id IS NOT NULL)
SELECT pm_id, month, count(DISTINCT org_id) FILTER (WHERE s = 1) AS start_month_orgs,
       count(DISTINCT org_id) FILTER (WHERE e = 1) AS end_month_orgs
FROM marks GROUP BY pm_id, month
