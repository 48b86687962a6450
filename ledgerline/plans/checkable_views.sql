SELECT name, predicate, alert_only, list_transform(columns, lambda c: c.name) AS column_names
FROM view_registry WHERE materialized AND NOT own_partitioning AND NOT starts_with(name, '.')
