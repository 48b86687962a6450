SELECT object_id AS manager_id, min(ts) AS first_ts,
       CAST(DATE '2026-12-31' - CAST(min(ts) AS DATE) AS INTEGER) AS days_since_first,
       (DATE '2026-12-31' - CAST(min(ts) AS DATE)) < 183 AS is_novice
FROM admin_log WHERE object_type IN ('user', 'user_data') GROUP BY object_id
