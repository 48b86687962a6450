WITH budgets AS (<<budget_for_period>>),
settled AS (<<trim_unsettled>>),
sizes AS (<<month_workdays>>),
latest AS (
  SELECT s.segment_id, s.metric, s.cum_amount, s.new_work_day_num
  FROM settled s JOIN budgets b ON (b.segment_id, b.metric, b.report_year, b.report_month) = (s.segment_id, s.metric, s.year, s.month)
  WHERE s.cum_amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.segment_id, s.metric ORDER BY s.day DESC) = 1),
state AS (
  SELECT b.*, coalesce(l.cum_amount, 0) AS earned, greatest(b.budget - coalesce(l.cum_amount, 0), 0) AS gap,
         greatest(m.workdays - coalesce(l.new_work_day_num, 0), 0) AS workdays_left
  FROM budgets b LEFT JOIN latest l USING (segment_id, metric)
  LEFT JOIN sizes m ON m.year = b.report_year AND m.month = b.report_month WHERE b.budget IS NOT NULL),
finishes AS (
  SELECT s.segment_id, s.metric, make_date(s.year, s.month, 1) AS finish_month, sum(s.amount) AS finish
  FROM settled s JOIN state t USING (segment_id, metric) JOIN sizes m ON m.year = s.year AND m.month = s.month
  WHERE make_date(s.year, s.month, 1) < make_date(t.report_year, t.report_month, 1) AND s.new_work_day_num > m.workdays - t.workdays_left
  GROUP BY ALL),
best AS (SELECT * FROM finishes QUALIFY row_number() OVER (PARTITION BY segment_id, metric ORDER BY finish DESC, finish_month DESC) = 1)
SELECT segment_id, metric, budget, earned, gap, workdays_left, CAST(gap AS DOUBLE) / nullif(workdays_left, 0) AS needed_per_workday,
       finish AS best_finish, finish_month AS best_finish_month, gap = 0 OR coalesce(finish >= gap, false) AS reachable
FROM state LEFT JOIN best USING (segment_id, metric)
