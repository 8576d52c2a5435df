WITH templates(slot, kind, name, parent_slot) AS (
    VALUES (1, 'resource_group', 'rg-{p}-core-{e}-{l}', 0), (2, 'resource_group', 'rg-{p}-security-{e}-{l}', 0),
           (3, 'resource_group', 'rg-{p}-data-{e}-{l}', 0), (4, 'data_factory', 'adf-{p}-{e}-{l}', 3),
           (5, 'key_vault', 'kv-{p}-{e}-{l}', 2), (6, 'nic', 'nic-{p}-jump-{e}-{l}', 1), (7, 'vm', 'vm-{p}-jump-{e}-{l}', 1),
           (8, 'private_endpoint', 'pe-{p}-adf-{e}-{l}', 3), (9, 'nsg', 'nsg-{p}-AzureBastionSubnet-{e}-{l}', 1),
           (10, 'nsg', 'nsg-{p}-core-{e}-{l}', 1), (11, 'nsg', 'nsg-{p}-data-{e}-{l}', 3), (12, 'nsg', 'nsg-{p}-security-{e}-{l}', 2),
           (13, 'subnet', 'core', -1), (14, 'subnet', 'data', -1), (15, 'subnet', 'security', -1),
           (16, 'subnet', 'AzureBastionSubnet', -1), (17, 'resource_group', 'rg-{p}-unmanaged-{e}-{l}', 0),
           (18, 'storage', 'stg{p}{e}tfstate{l}', 17), (19, 'container', 'tfstate', 18)
),
valid AS (
    SELECT deployment_id, project_abbr AS p, coalesce(environment, 'dev') AS e, coalesce(location_abbr, 'ca') AS l,
           license_plate AS x
    FROM deployments
    WHERE coalesce(environment, 'dev') IN ('dev', 'test', 'prod')
      AND coalesce(location, 'Canada Central') IN ('Canada Central', 'Canada East')
      AND coalesce(location_abbr, 'ca') IN ('ca', 'ce')
),
rendered AS (
    SELECT v.deployment_id, v.x, v.e, t.slot, t.kind, t.parent_slot,
           replace(replace(replace(t.name, '{p}', v.p), '{e}', v.e), '{l}', v.l) AS name
    FROM valid v, templates t
),
expected AS (
    SELECT r.deployment_id, r.slot, r.kind, r.name,
           CASE WHEN r.parent_slot = 0 THEN ''
                WHEN r.parent_slot = -1 THEN r.x || '-' || r.e || '-networking/' || r.x || '-' || r.e || '-vwan-spoke'
                ELSE par.name END AS parent
    FROM rendered r LEFT JOIN rendered par ON par.deployment_id = r.deployment_id AND par.slot = r.parent_slot
)
, activity_owners AS (
    SELECT name AS scope, deployment_id FROM expected WHERE kind = 'resource_group'
    UNION SELECT split_part(parent, '/', 1), deployment_id FROM expected WHERE kind = 'subnet'
),
grants AS (SELECT DISTINCT ON (assignment_id) * FROM role_grants),
grant_owners AS (
    SELECT g.assignment_id, e.deployment_id FROM grants g JOIN expected e
      ON e.slot = 18 AND ends_with(g.scope, '/storageAccounts/' || e.name)
    UNION SELECT g.assignment_id, d.deployment_id FROM grants g JOIN deployments d ON g.scope = '/subscriptions/' || d.subscription_id
)
SELECT o.deployment_id, 'activity' AS source, a.activity_id::VARCHAR AS event_id, a.ts, a.caller AS actor, a.operation AS action,
       coalesce(a.lock_name, a.target) AS object
FROM (SELECT DISTINCT ON (activity_id) * FROM activity_log) a LEFT JOIN activity_owners o USING (scope)
UNION ALL
SELECT p.deployment_id, 'firewall', f.edit_id::VARCHAR, f.ts, f.actor, f.action, f.ip
FROM (SELECT DISTINCT ON (edit_id) * FROM firewall_edits) f LEFT JOIN (SELECT DISTINCT store_id, deployment_id FROM store_policies) p USING (store_id)
UNION ALL
SELECT o.deployment_id, 'grant', g.assignment_id, g.created_at, NULL, g.role_name, g.principal_id
FROM grants g LEFT JOIN grant_owners o USING (assignment_id)
