SELECT name AS view_name, CAST(day AS DATE) AS day
FROM view_registry, generate_series(DATE '2026-12-02', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
WHERE materialized AND NOT own_partitioning AND NOT starts_with(name, '.')
