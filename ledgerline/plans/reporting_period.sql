WITH runs AS (
  SELECT cal_date AS run_date, work_day_num AS run_workday,
         CASE WHEN work_day_num IN (1, 2) THEN CAST(date_trunc('month', cal_date) - INTERVAL 1 MONTH AS DATE)
              ELSE CAST(date_trunc('month', cal_date) AS DATE) END AS p
  FROM work_calendar WHERE work_day_flag = 1),
sizes AS (SELECT year, month, max(work_day_num) AS workdays FROM work_calendar GROUP BY year, month)
SELECT r.run_date, r.run_workday, CAST(year(r.p) AS INTEGER) AS report_year, CAST(month(r.p) AS INTEGER) AS report_month,
       CAST(s.workdays AS INTEGER) AS report_workdays
FROM runs r LEFT JOIN sizes s ON s.year = year(r.p) AND s.month = month(r.p)
