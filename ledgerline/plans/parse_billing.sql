WITH parsed AS (
  SELECT id, valid,
         CASE WHEN valid THEN CASE WHEN NOT list_contains(json_keys(data), 'count') THEN 1
              ELSE CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.count') AS DOUBLE), 0)) AS BIGINT) END END AS orgs,
         CASE WHEN valid THEN coalesce(TRY_CAST(json_extract_string(data, '$.day_sum') AS DECIMAL(18,2)), 0) END AS day_sum,
         CASE WHEN valid THEN coalesce(TRY_CAST(json_extract_string(data, '$.reputation_sum') AS DECIMAL(18,2)), 0) END AS reputation_sum,
         CASE WHEN valid THEN coalesce(json_type(data, '$.features') = 'OBJECT', false) END AS has_features,
         CASE WHEN valid THEN CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.features.premium') AS DOUBLE), 0)) AS BIGINT) END AS premium_days,
         CASE WHEN valid THEN CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.features.reputation') AS DOUBLE), 0)) AS BIGINT) END AS reputation_days
  FROM (SELECT *, coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS valid FROM billing_transactions))
SELECT * FROM parsed
