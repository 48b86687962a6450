WITH deal_terms AS (<<deal_terms>>),
renewal_load AS (<<renewal_load>>),
calls AS (SELECT request_id, any_value(managers) AS managers, any_value(ts) AS ts FROM deal_requests GROUP BY request_id),
requests AS (SELECT t.*, t.orgs_in_deal AS k, managers, ts, CAST(ts AS DATE) AS day FROM deal_terms t JOIN calls USING (request_id)),
candidates AS (
  SELECT c.*, coalesce(h.orgs, 0) AS total
  FROM (SELECT DISTINCT request_id, k, start_date, end_date, day, unnest(managers) AS manager_id FROM requests) c
  ASOF JOIN manager_orgs_history h ON h.account_id = c.manager_id AND h.valid_from <= c.day),
logged AS (
  SELECT r.request_id, l.manager_id, l.orgs_in_deal
  FROM requests r JOIN (SELECT DISTINCT * FROM assignment_log) l
    ON CAST(l.ts AS DATE) = r.day AND l.ts < r.ts AND l.crm_deal_id <> r.crm_deal_id
  QUALIFY row_number() OVER (PARTITION BY r.request_id, l.crm_deal_id ORDER BY l.ts DESC, l.entry_id DESC) = 1),
today AS (SELECT request_id, manager_id, sum(orgs_in_deal) AS today FROM logged GROUP BY ALL),
first_log AS (SELECT object_id AS manager_id, CAST(min(ts) AS DATE) AS first_day FROM admin_log WHERE object_type IN ('user', 'user_data') GROUP BY ALL),
loads AS (
  SELECT c.request_id, c.manager_id, k, total, coalesce(today, 0) AS today, coalesce(s.start_month_orgs, 0) AS start_orgs,
         coalesce(e.end_month_orgs, 0) AS end_orgs, coalesce(c.day - first_day < 183, false) AS novice
  FROM candidates c LEFT JOIN today USING (request_id, manager_id) LEFT JOIN first_log USING (manager_id)
  LEFT JOIN renewal_load s ON s.pm_id = c.manager_id AND s.month = date_trunc('month', c.start_date)
  LEFT JOIN renewal_load e ON e.pm_id = c.manager_id AND e.month = date_trunc('month', c.end_date)),
-- Each rule keeps those who pass it; if nobody left would pass, it keeps all.
left1 AS (SELECT *, bool_or(start_orgs + today + k <= 20) OVER (PARTITION BY request_id) AS kept1 FROM loads QUALIFY (start_orgs + today + k <= 20) OR NOT kept1),
left2 AS (SELECT *, bool_or(end_orgs + today + k <= 15) OVER (PARTITION BY request_id) AS kept2 FROM left1 QUALIFY (end_orgs + today + k <= 15) OR NOT kept2),
left3 AS (SELECT *, bool_or(total + today + k <= 140) OVER (PARTITION BY request_id) AS kept3 FROM left2 QUALIFY (total + today + k <= 140) OR NOT kept3),
left4 AS (SELECT *, bool_or(today + k <= 3) OVER (PARTITION BY request_id) AS kept4 FROM left3 QUALIFY (today + k <= 3) OR NOT kept4),
left5 AS (SELECT *, bool_or(novice) OVER (PARTITION BY request_id) AS kept5 FROM left4 QUALIFY (novice) OR NOT kept5),
found AS (
  SELECT request_id, list(manager_id ORDER BY manager_id) AS managers_left,
         [label FOR label IN [CASE WHEN NOT any_value(kept1) THEN 'start_month_orgs_less_than_20' END,
                              CASE WHEN NOT any_value(kept2) THEN 'end_month_orgs_less_than_15' END,
                              CASE WHEN NOT any_value(kept3) THEN 'total_orgs_less_than_140' END,
                              CASE WHEN NOT any_value(kept4) THEN 'today_orgs_less_than_3' END,
                              CASE WHEN NOT any_value(kept5) THEN 'novice' END] IF label IS NOT NULL] AS skipped_rules
  FROM left5 GROUP BY request_id)
SELECT request_id, crm_deal_id, coalesce(managers_left, []) AS managers_left, coalesce(skipped_rules, []) AS skipped_rules
FROM requests LEFT JOIN found USING (request_id)
