WITH starts AS (
  SELECT request_id, crm_deal_id,
         CASE WHEN start_date IS NULL OR regexp_replace(start_date, '\s', '', 'g') = '' THEN CAST(ts AS DATE)
              WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         (NOT (start_date IS NULL OR regexp_replace(start_date, '\s', '', 'g') = '') AND (NOT regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') OR TRY_STRPTIME(start_date, '%Y-%m-%d') IS NULL)) AS bad_start_date
  FROM deal_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
deal_tx AS (
  SELECT DISTINCT d._id AS crm_deal_id, t.id AS transaction_id, t.data
  FROM (SELECT _id, unnest(transaction_ids) AS tid FROM crm_deals) d JOIN billing_transactions t ON t.id = d.tid),
parsed AS (
  SELECT crm_deal_id, transaction_id, valid,
         CASE WHEN valid THEN CASE WHEN NOT list_contains(json_keys(data), 'count') THEN 1
              ELSE CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.count') AS DOUBLE), 0)) AS BIGINT) END END AS orgs,
         CASE WHEN valid THEN coalesce(TRY_CAST(json_extract_string(data, '$.day_sum') AS DECIMAL(18,2)), 0) END AS day_sum,
         CASE WHEN valid THEN coalesce(TRY_CAST(json_extract_string(data, '$.reputation_sum') AS DECIMAL(18,2)), 0) END AS reputation_sum,
         CASE WHEN valid THEN coalesce(json_type(data, '$.features') = 'OBJECT', false) END AS has_features,
         CASE WHEN valid THEN CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.features.premium') AS DOUBLE), 0)) AS BIGINT) END AS premium_days,
         CASE WHEN valid THEN CAST(trunc(coalesce(TRY_CAST(json_extract_string(data, '$.features.reputation') AS DOUBLE), 0)) AS BIGINT) END AS reputation_days
  FROM (SELECT *, coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS valid FROM deal_tx)),
totals AS (
  SELECT crm_deal_id, count(*) AS n_transactions, CAST(coalesce(sum(orgs), 0) AS BIGINT) AS orgs,
         CAST(coalesce(sum(day_sum), 0) AS DECIMAL(18,2)) AS day_sum,
         CAST(coalesce(sum(reputation_sum), 0) AS DECIMAL(18,2)) AS reputation_sum,
         CAST(coalesce(sum(premium_days), 0) AS BIGINT) AS premium_days,
         CAST(coalesce(sum(reputation_days), 0) AS BIGINT) AS reputation_days,
         count(*) FILTER (WHERE NOT valid OR NOT coalesce(has_features, false)) AS bad_transactions
  FROM parsed GROUP BY crm_deal_id),
valid_deals AS (
  SELECT d._id AS crm_deal_id FROM crm_deals d
  WHERE d.status = 'won' AND d.transaction_ids IS NOT NULL AND len(d.transaction_ids) > 0),
terms AS (
  SELECT s.request_id, s.crm_deal_id, s.start_date, coalesce(t.orgs, 0) AS orgs_in_deal,
         CASE WHEN coalesce(t.day_sum, 0) > coalesce(t.reputation_sum, 0) THEN coalesce(t.premium_days, 0)
              ELSE coalesce(t.reputation_days, 0) END AS main_days
  FROM starts s JOIN valid_deals v ON v.crm_deal_id = s.crm_deal_id
  LEFT JOIN totals t ON t.crm_deal_id = s.crm_deal_id
  WHERE s.start_date IS NOT NULL AND coalesce(t.bad_transactions, 0) = 0)
SELECT request_id, crm_deal_id, start_date, CAST(orgs_in_deal AS BIGINT) AS orgs_in_deal,
       CAST(greatest(main_days, 30) AS BIGINT) AS service_days, main_days < 30 AS term_raised,
       CAST(start_date + CAST(greatest(main_days, 30) AS INTEGER) AS DATE) AS end_date
FROM terms
