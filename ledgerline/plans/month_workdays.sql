SELECT year, month, CAST(coalesce(max(work_day_num), 0) AS INTEGER) AS workdays,
       min(cal_date) FILTER (WHERE work_day_flag = 1) AS first_work_date,
       max(cal_date) FILTER (WHERE work_day_flag = 1) AS last_work_date
FROM work_calendar GROUP BY year, month
