WITH exp_rows AS (
  SELECT * FROM stat_events WHERE exp_id IS NOT NULL AND exp_arm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
arm_values AS (
  SELECT exp_id, exp_arm, count(*) AS events,
         count(value) FILTER (WHERE event_type = 'view') AS n_values,
         avg(value) FILTER (WHERE event_type = 'view') AS mean_value,
         var_samp(value) FILTER (WHERE event_type = 'view') AS var_value
  FROM exp_rows GROUP BY exp_id, exp_arm),
arm_users AS (
  SELECT exp_id, exp_arm, count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'booking') AS converted
  FROM exp_rows GROUP BY exp_id, exp_arm),
summary AS (
  SELECT v.exp_id, v.exp_arm, v.events, CAST(coalesce(u.users, 0) AS BIGINT) AS users,
         CAST(coalesce(u.converted, 0) AS BIGINT) AS converted,
         CASE WHEN coalesce(u.users, 0) > 0 THEN u.converted / u.users END AS conversion_rate,
         v.n_values, v.mean_value, CASE WHEN v.n_values >= 2 THEN v.var_value END AS var_value
  FROM arm_values v LEFT JOIN arm_users u USING (exp_id, exp_arm))
SELECT * FROM summary
