WITH renewal_load AS (<<renewal_load>>),
log AS (SELECT DISTINCT *, CAST(ts AS DATE) AS day, coalesce(orgs_in_deal, 0) AS k FROM assignment_log),
-- The latest earlier entry of every other deal of the day.
standing AS (
  SELECT e.entry_id, e.manager_id AS mine, o.manager_id, o.k
  FROM log e JOIN log o ON o.day = e.day AND (o.ts, o.entry_id) < (e.ts, e.entry_id) AND o.crm_deal_id IS DISTINCT FROM e.crm_deal_id
  QUALIFY row_number() OVER (PARTITION BY e.entry_id, o.crm_deal_id ORDER BY o.ts DESC, o.entry_id DESC) = 1),
before AS (SELECT entry_id, sum(k) AS before FROM standing WHERE manager_id = mine GROUP BY entry_id),
first_log AS (SELECT object_id AS manager_id, CAST(min(ts) AS DATE) AS first_day FROM admin_log WHERE object_type IN ('user', 'user_data') GROUP BY ALL),
held AS (SELECT DISTINCT account_id, valid_from, orgs FROM manager_orgs_history),
loads AS (
  SELECT l.*, k + coalesce(before, 0) AS today, coalesce(s.start_month_orgs, 0) AS start_orgs, coalesce(e.end_month_orgs, 0) AS end_orgs,
         coalesce(h.orgs, 0) AS total, coalesce(l.day - first_day < 183, false) AS novice
  FROM log l LEFT JOIN before USING (entry_id) LEFT JOIN first_log USING (manager_id)
  LEFT JOIN renewal_load s ON s.pm_id = l.manager_id AND s.month = date_trunc('month', l.start_date)
  LEFT JOIN renewal_load e ON e.pm_id = l.manager_id AND e.month = date_trunc('month', l.end_date)
  ASOF LEFT JOIN held h ON h.account_id = l.manager_id AND h.valid_from <= l.day),
judged AS (
  SELECT *, [label FOR label IN [CASE WHEN start_orgs + today > 20 THEN 'start_month_orgs_less_than_20' END,
                                 CASE WHEN end_orgs + today > 15 THEN 'end_month_orgs_less_than_15' END,
                                 CASE WHEN total + today > 140 THEN 'total_orgs_less_than_140' END,
                                 CASE WHEN today > 3 THEN 'today_orgs_less_than_3' END,
                                 CASE WHEN NOT novice THEN 'novice' END]
             IF label IS NOT NULL AND NOT coalesce(list_contains(unapplied_filters, label), false)] AS broken_rules
  FROM loads)
SELECT entry_id, crm_deal_id, manager_id, ts, start_orgs + today AS start_month_load, end_orgs + today AS end_month_load,
       total + today AS total_load, today AS today_load, broken_rules
FROM judged WHERE len(broken_rules) > 0
