WITH renewal_load AS (<<renewal_load>>),
latest AS (
  SELECT *, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM assignment_log)
  QUALIFY row_number() OVER (PARTITION BY crm_deal_id, CAST(ts AS DATE) ORDER BY ts DESC, entry_id DESC) = 1),
loads AS (
  SELECT l.manager_id, l.day, count(*) AS deals, CAST(sum(orgs_in_deal) AS BIGINT) AS today_orgs,
         coalesce(max(s.start_month_orgs), 0) AS start_orgs, coalesce(max(e.end_month_orgs), 0) AS end_orgs,
         count(*) FILTER (WHERE list_contains(unapplied_filters, 'start_month_orgs_less_than_20')) AS skipped_start_month,
         count(*) FILTER (WHERE list_contains(unapplied_filters, 'end_month_orgs_less_than_15')) AS skipped_end_month,
         count(*) FILTER (WHERE list_contains(unapplied_filters, 'total_orgs_less_than_140')) AS skipped_total,
         count(*) FILTER (WHERE list_contains(unapplied_filters, 'today_orgs_less_than_3')) AS skipped_today,
         count(*) FILTER (WHERE list_contains(unapplied_filters, 'novice')) AS skipped_novice
  FROM latest l
  LEFT JOIN renewal_load s ON s.pm_id = l.manager_id AND s.month = date_trunc('month', l.start_date)
  LEFT JOIN renewal_load e ON e.pm_id = l.manager_id AND e.month = date_trunc('month', l.end_date)
  GROUP BY l.manager_id, l.day),
held AS (
  SELECT l.*, today_orgs + start_orgs AS start_month_load, today_orgs + end_orgs AS end_month_load,
         today_orgs + coalesce(h.orgs, 0) AS total_load
  FROM loads l ASOF LEFT JOIN manager_orgs_history h ON h.account_id = l.manager_id AND h.valid_from <= l.day)
SELECT manager_id, day, deals, today_orgs, start_month_load, end_month_load, total_load,
       [label FOR label IN [CASE WHEN start_month_load >= 20 THEN 'start_month_orgs_less_than_20' END,
                    CASE WHEN end_month_load >= 15 THEN 'end_month_orgs_less_than_15' END,
                    CASE WHEN total_load >= 140 THEN 'total_orgs_less_than_140' END,
                    CASE WHEN today_orgs >= 3 THEN 'today_orgs_less_than_3' END] IF label IS NOT NULL] AS limits_reached,
       skipped_start_month, skipped_end_month, skipped_total, skipped_today, skipped_novice
FROM held
