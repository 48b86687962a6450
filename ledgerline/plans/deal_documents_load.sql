SELECT _id, status, owner, transaction_ids FROM crm_deals
WHERE updated_at >= TIMESTAMP '2026-12-01' AND updated_at < TIMESTAMP '2027-01-01'
