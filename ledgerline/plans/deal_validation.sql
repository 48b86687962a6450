WITH asked AS (SELECT DISTINCT crm_deal_id FROM deal_requests)
SELECT a.crm_deal_id, d.status,
       CASE WHEN d._id IS NULL THEN 'deal_not_found'
            WHEN d.status IS DISTINCT FROM 'won' THEN 'deal_not_won'
            WHEN d.transaction_ids IS NULL OR len(d.transaction_ids) = 0 THEN 'no_transaction_ids' END AS reject_reason
FROM asked a LEFT JOIN crm_deals d ON d._id = a.crm_deal_id
