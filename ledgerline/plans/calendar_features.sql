SELECT cal_date, CAST(year(cal_date) AS INTEGER) AS year, CAST(month(cal_date) AS INTEGER) AS month,
       CAST(day(cal_date) AS INTEGER) AS day_of_month, monthname(cal_date) AS month_name,
       CAST(isodow(cal_date) - 1 AS INTEGER) AS weekday, CAST(date_trunc('month', cal_date) AS DATE) AS month_start,
       strftime(cal_date, '%Y-%m-%d') AS iso_date
FROM work_calendar
