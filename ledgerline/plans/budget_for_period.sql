WITH
-- Reporting month of the run day; no row on a day off.
period AS (
  SELECT year(p) AS ry, month(p) AS rm FROM (
    SELECT CASE WHEN work_day_num IN (1, 2) THEN CAST(date_trunc('month', cal_date) - INTERVAL 1 MONTH AS DATE)
                ELSE CAST(date_trunc('month', cal_date) AS DATE) END AS p
    FROM work_calendar WHERE cal_date = DATE '2026-12-16' AND work_day_flag = 1)),
segs AS (SELECT DISTINCT segment_id FROM revenue_daily),
b AS (SELECT b.segment_id, max(total_budget) AS tb, max(reputation_budget) AS rb
      FROM month_budget b, period p WHERE b.year = p.ry AND b.month = p.rm GROUP BY b.segment_id)
SELECT s.segment_id, m.metric, CAST(p.ry AS INTEGER) AS report_year, CAST(p.rm AS INTEGER) AS report_month,
       CAST(CASE WHEN m.metric = 'total' THEN b.tb ELSE b.rb END AS DECIMAL(18,2)) AS budget
FROM segs s CROSS JOIN period p CROSS JOIN (VALUES ('total'), ('reputation')) m(metric)
LEFT JOIN b ON b.segment_id = s.segment_id
