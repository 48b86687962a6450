WITH starts AS (
  SELECT request_id, crm_deal_id,
         CASE WHEN start_date IS NULL OR regexp_replace(start_date, '\s', '', 'g') = '' THEN CAST(ts AS DATE)
              WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         (NOT (start_date IS NULL OR regexp_replace(start_date, '\s', '', 'g') = '') AND (NOT regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') OR TRY_STRPTIME(start_date, '%Y-%m-%d') IS NULL)) AS bad_start_date
  FROM deal_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id, start_date, bad_start_date FROM starts
