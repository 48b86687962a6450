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
-- Reporting month of the run day.
period AS (
  SELECT year(p) AS ry, month(p) AS rm FROM (
    SELECT CASE WHEN work_day_num IN (1, 2) THEN CAST(date_trunc('month', cal_date) - INTERVAL 1 MONTH AS DATE)
                ELSE CAST(date_trunc('month', cal_date) AS DATE) END AS p
    FROM work_calendar WHERE cal_date = DATE '2026-12-16')),
peaks AS (
  SELECT segment_id, metric, year, month, max(cum_amount) AS peak_cum FROM settled
  WHERE year < (SELECT ry FROM period) AND cum_amount IS NOT NULL
  GROUP BY segment_id, metric, year, month)
SELECT segment_id, metric, month, CAST(year AS INTEGER) AS best_year, peak_cum FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, metric, month ORDER BY peak_cum DESC, year) AS r FROM peaks)
WHERE r = 1
