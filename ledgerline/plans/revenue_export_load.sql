WITH d AS (SELECT DISTINCT * FROM revenue_daily),
c AS (SELECT d.*, CASE WHEN regexp_full_match(d.day, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(d.day, '%Y-%m-%d') AS DATE) END AS dd FROM d)
SELECT c.dd AS day, c.segment_id, c.year, c.month, c.new_work_day_num, c.days_before_month_end, c.days_in_data,
       c.total, c.cum_total, c.reputation, c.cum_reputation
FROM c LEFT JOIN work_calendar w ON w.cal_date = c.dd
WHERE c.dd IS NOT NULL AND c.year = year(c.dd) AND c.month = month(c.dd) AND w.work_day_flag = 1
  AND c.new_work_day_num = w.work_day_num
  AND ((c.total IS NULL) = (c.cum_total IS NULL)) AND ((c.reputation IS NULL) = (c.cum_reputation IS NULL))
