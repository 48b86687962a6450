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
  FROM arm_values v LEFT JOIN arm_users u USING (exp_id, exp_arm)),
base AS (SELECT e.exp_id, a.conversion_rate AS p1 FROM (SELECT DISTINCT exp_id FROM summary) e LEFT JOIN summary a ON a.exp_id = e.exp_id AND a.exp_arm = 'a'),
grid AS (SELECT b.exp_id, CAST(m.mde AS DOUBLE) AS mde, b.p1, p1 + mde AS p2 FROM base b CROSS JOIN (VALUES (0.01), (0.02), (0.03), (0.05)) m(mde)),
effect AS (SELECT *, CASE WHEN p1 IS NOT NULL AND p2 >= 0 AND p2 <= 1 THEN 2 * asin(sqrt(p2)) - 2 * asin(sqrt(p1)) END AS h FROM grid),
sized AS (SELECT exp_id, mde, p1, p2, CAST(CASE WHEN h <> 0 THEN floor(power(2.801581787013578 / h, 2) * 2) END AS BIGINT) AS n1 FROM effect),
traffic AS (
  SELECT exp_id, count(DISTINCT user_id) AS traffic FROM stat_events
  WHERE exp_id IS NOT NULL AND exp_arm IS NOT NULL AND user_id IS NOT NULL AND event_date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
  GROUP BY exp_id)
SELECT s.exp_id, s.mde, s.n1 + s.n1 AS total, CAST(coalesce(t.traffic, 0) AS BIGINT) AS traffic,
       CAST(CASE WHEN coalesce(t.traffic, 0) > 0 AND s.n1 IS NOT NULL THEN round_even((s.n1 + s.n1) / (t.traffic / 30.0), 0) END AS BIGINT) AS days
FROM sized s LEFT JOIN traffic t USING (exp_id)
