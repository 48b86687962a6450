WITH deal_tx AS (
  SELECT DISTINCT d._id AS crm_deal_id, t.id AS transaction_id, t.data
  FROM (SELECT _id, unnest(transaction_ids) AS tid FROM crm_deals) d JOIN billing_transactions t ON t.id = d.tid)
SELECT * FROM deal_tx
