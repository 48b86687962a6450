SELECT segment_id, year, month, total_budget, reputation_budget FROM month_budget
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(total_budget) AS DECIMAL(18,2)), CAST(sum(reputation_budget) AS DECIMAL(18,2)) FROM month_budget
