WITH
-- Long series: exact copies once, restated days averaged (half up to cents).
dedup AS (SELECT DISTINCT * FROM revenue_daily),
daily AS (
  SELECT segment_id, TRY_CAST(day AS DATE) AS day,
         min(year) AS year, min(month) AS month, min(new_work_day_num) AS new_work_day_num,
         min(days_before_month_end) AS days_before_month_end, min(days_in_data) AS days_in_data,
         CAST(CAST(CASE WHEN sum(total) >= 0 THEN (2 * CAST(sum(total) * 100 AS HUGEINT) + count(total)) // (2 * count(total)) ELSE -((-2 * CAST(sum(total) * 100 AS HUGEINT) + count(total)) // (2 * count(total))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total,
         CAST(CAST(CASE WHEN sum(cum_total) >= 0 THEN (2 * CAST(sum(cum_total) * 100 AS HUGEINT) + count(cum_total)) // (2 * count(cum_total)) ELSE -((-2 * CAST(sum(cum_total) * 100 AS HUGEINT) + count(cum_total)) // (2 * count(cum_total))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cum_total,
         CAST(CAST(CASE WHEN sum(reputation) >= 0 THEN (2 * CAST(sum(reputation) * 100 AS HUGEINT) + count(reputation)) // (2 * count(reputation)) ELSE -((-2 * CAST(sum(reputation) * 100 AS HUGEINT) + count(reputation)) // (2 * count(reputation))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS reputation,
         CAST(CAST(CASE WHEN sum(cum_reputation) >= 0 THEN (2 * CAST(sum(cum_reputation) * 100 AS HUGEINT) + count(cum_reputation)) // (2 * count(cum_reputation)) ELSE -((-2 * CAST(sum(cum_reputation) * 100 AS HUGEINT) + count(cum_reputation)) // (2 * count(cum_reputation))) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cum_reputation
  FROM dedup GROUP BY segment_id, TRY_CAST(day AS DATE)),
series AS (
  SELECT segment_id, 'total' AS metric, day, year, month, new_work_day_num, days_before_month_end, days_in_data,
         total AS amount, cum_total AS cum_amount FROM daily
  UNION ALL
  SELECT segment_id, 'reputation' AS metric, day, year, month, new_work_day_num, days_before_month_end, days_in_data,
         reputation AS amount, cum_reputation AS cum_amount FROM daily),
-- Settled rows: drop the latest row, or the latest two when it is below mean / 50.
ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(amount) OVER w AS latest,
         count(*) OVER (PARTITION BY segment_id, metric) AS n,
         sum(amount) OVER (PARTITION BY segment_id, metric) AS tot
  FROM series WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY segment_id, metric ORDER BY day DESC)),
settled AS (
  SELECT segment_id, metric, day, year, month, new_work_day_num, days_before_month_end, days_in_data, amount, cum_amount
  FROM ranked WHERE rn > CASE WHEN latest * 50 * n < tot THEN 2 ELSE 1 END),
-- Reporting month of the run day; no row on a day off.
period AS (
  SELECT year(p) AS ry, month(p) AS rm FROM (
    SELECT CASE WHEN work_day_num IN (1, 2) THEN CAST(date_trunc('month', cal_date) - INTERVAL 1 MONTH AS DATE)
                ELSE CAST(date_trunc('month', cal_date) AS DATE) END AS p
    FROM work_calendar WHERE cal_date = DATE '2026-12-16' AND work_day_flag = 1)),
month_rows AS (SELECT s.* FROM settled s, period p WHERE s.month = p.rm AND s.year <= p.ry),
peaks AS (SELECT segment_id, metric, year, max(cum_amount) AS peak FROM month_rows, period
          WHERE year < ry AND cum_amount IS NOT NULL GROUP BY segment_id, metric, year),
best AS (SELECT segment_id, metric, year AS best_year, peak AS best_peak FROM (
           SELECT *, row_number() OVER (PARTITION BY segment_id, metric ORDER BY peak DESC, year) AS r FROM peaks) WHERE r = 1),
cur AS (SELECT m.* FROM month_rows m, period p WHERE m.year = p.ry),
bst AS (SELECT m.* FROM month_rows m JOIN best b ON m.segment_id = b.segment_id AND m.metric = b.metric AND m.year = b.best_year),
keys AS (SELECT segment_id, metric, new_work_day_num AS workday FROM cur
         UNION SELECT segment_id, metric, new_work_day_num FROM bst),
budget AS (
  SELECT b.segment_id, max(total_budget) AS tb, max(reputation_budget) AS rb
  FROM month_budget b, period p WHERE b.year = p.ry AND b.month = p.rm GROUP BY b.segment_id),
joined AS (
  SELECT k.segment_id, k.metric, k.workday, b.best_year, b.best_peak,
         (SELECT avg(cum_amount) FROM cur c WHERE c.segment_id = k.segment_id AND c.metric = k.metric AND c.new_work_day_num = k.workday) AS cur_cum,
         (SELECT avg(amount) FROM cur c WHERE c.segment_id = k.segment_id AND c.metric = k.metric AND c.new_work_day_num = k.workday) AS cur_amt,
         (SELECT avg(cum_amount) FROM bst c WHERE c.segment_id = k.segment_id AND c.metric = k.metric AND c.new_work_day_num = k.workday) AS best_cum,
         (SELECT avg(amount) FROM bst c WHERE c.segment_id = k.segment_id AND c.metric = k.metric AND c.new_work_day_num = k.workday) AS best_amt,
         CASE WHEN k.metric = 'total' THEN g.tb ELSE g.rb END AS budget
  FROM keys k LEFT JOIN best b USING (segment_id, metric) LEFT JOIN budget g ON g.segment_id = k.segment_id),
report AS (
  SELECT segment_id, metric, CAST(workday AS INTEGER) AS workday, CAST(best_year AS INTEGER) AS best_year,
         CAST(cur_cum AS DECIMAL(18,2)) AS current_total,
         CAST(CASE WHEN best_year IS NOT NULL THEN coalesce(best_cum, best_peak) END AS DECIMAL(18,2)) AS best_year_total,
         (best_year IS NOT NULL AND best_cum IS NULL) AS is_padded,
         round_even((CAST(cur_amt AS DOUBLE) / nullif(CAST(best_amt AS DOUBLE), 0) - 1) * 100, 2) AS day_diff,
         round_even((CAST(cur_cum AS DOUBLE) / nullif(CAST(CASE WHEN best_year IS NOT NULL THEN coalesce(best_cum, best_peak) END AS DOUBLE), 0) - 1) * 100, 2) AS cumsum_diff,
         round_even(CAST(cur_cum AS DOUBLE) / nullif(CAST(budget AS DOUBLE), 0) * 100, 1) AS current_pct_of_budget,
         round_even(CAST(CASE WHEN best_year IS NOT NULL THEN coalesce(best_cum, best_peak) END AS DOUBLE) / nullif(CAST(budget AS DOUBLE), 0) * 100, 1) AS best_pct_of_budget
  FROM joined),
size AS (SELECT max(w.work_day_num) AS wd FROM work_calendar w, period p WHERE w.year = p.ry AND w.month = p.rm),
agg AS (
  SELECT segment_id, metric, max(best_year) AS best_year,
         max(workday) FILTER (WHERE current_total IS NOT NULL) AS last_workday,
         arg_max(current_total, workday) FILTER (WHERE current_total IS NOT NULL) AS current_total,
         max(current_total) AS peak_total,
         arg_max(cumsum_diff, workday) FILTER (WHERE cumsum_diff IS NOT NULL) AS last_cumsum_diff,
         arg_max(current_pct_of_budget, workday) FILTER (WHERE current_total IS NOT NULL) AS current_pct_of_budget
  FROM report GROUP BY segment_id, metric),
peakwd AS (SELECT r.segment_id, r.metric, min(r.workday) AS peak_workday FROM report r JOIN agg a USING (segment_id, metric)
           WHERE r.current_total = a.peak_total GROUP BY r.segment_id, r.metric)
SELECT a.segment_id, a.metric, a.best_year, CAST(a.last_workday AS INTEGER) AS last_workday, a.current_total, a.peak_total,
       CAST(p.peak_workday AS INTEGER) AS peak_workday, a.last_cumsum_diff,
       CASE WHEN a.last_cumsum_diff IS NULL THEN NULL
            WHEN trunc(a.last_cumsum_diff) > 0 THEN '+ ' || CAST(CAST(trunc(a.last_cumsum_diff) AS BIGINT) AS VARCHAR)
            ELSE '- ' || CAST(abs(CAST(trunc(a.last_cumsum_diff) AS BIGINT)) AS VARCHAR) END AS diff_label,
       a.current_pct_of_budget, CAST(s.wd AS INTEGER) AS workdays_in_month,
       coalesce(a.last_workday >= 5 AND a.last_workday < s.wd, false) AS show_forecast_line,
       coalesce(a.last_workday >= 5, false) AS show_forecast_label
FROM agg a LEFT JOIN peakwd p USING (segment_id, metric) CROSS JOIN size s
