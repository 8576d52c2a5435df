WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots)
SELECT s.snapshot_date, s.resource_id, s.deployment_id, s.kind, s.name, s.parent
FROM snap s
WHERE s.parent <> ''
  AND CASE WHEN contains(s.parent, '/') THEN NOT EXISTS (
               SELECT 1 FROM deployments d JOIN networks n ON n.network_id = d.network_id
               WHERE d.deployment_id = s.deployment_id AND n.resource_group || '/' || n.name = s.parent)
           ELSE NOT EXISTS (SELECT 1 FROM snap p WHERE p.snapshot_date = s.snapshot_date AND p.deployment_id = s.deployment_id AND p.name = s.parent)
      END
