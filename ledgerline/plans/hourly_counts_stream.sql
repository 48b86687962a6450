WITH once AS (SELECT * FROM stat_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT event_date, date_trunc('hour', event_time) AS hour, event_type, count(*) AS events, sum(value) AS value_sum
FROM once GROUP BY event_date, date_trunc('hour', event_time), event_type
