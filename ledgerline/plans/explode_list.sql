SELECT request_id, crm_deal_id,
       unnest(CASE WHEN managers IS NULL OR len(managers) = 0 THEN [NULL::BIGINT] ELSE managers END) AS manager_id
FROM deal_requests
