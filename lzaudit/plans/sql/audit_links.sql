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
, snap AS (
    SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots
),
dates AS (SELECT DISTINCT snapshot_date FROM snap),
want AS (SELECT e.*, d.snapshot_date FROM expected e, dates d)
, rec AS (
SELECT coalesce(w.snapshot_date, s.snapshot_date) AS snapshot_date, coalesce(w.deployment_id, s.deployment_id) AS deployment_id,
       w.slot, s.resource_id, coalesce(w.kind, s.kind) AS kind, coalesce(w.parent, s.parent) AS parent,
       coalesce(w.name, s.name) AS name, s.links,
       CASE WHEN w.slot IS NOT NULL AND s.resource_id IS NOT NULL THEN 'present' WHEN s.resource_id IS NULL THEN 'missing' ELSE 'unexpected' END AS status
FROM want w FULL OUTER JOIN snap s
  ON w.snapshot_date = s.snapshot_date AND w.deployment_id = s.deployment_id AND w.kind = s.kind AND w.parent = s.parent AND w.name = s.name
)
, links_checked AS (
    SELECT r.snapshot_date, r.deployment_id, r.resource_id, r.slot, l.link, l.to_slot,
           list_contains(map_keys(r.links), l.link) AS has, r.links[l.link] AS target_id
    FROM rec r JOIN (VALUES (13, 'nsg', 10), (14, 'nsg', 11), (15, 'nsg', 12), (16, 'nsg', 9), (6, 'subnet', 13),
                            (7, 'nic', 6), (8, 'subnet', 14), (8, 'service', 4)) l(from_slot, link, to_slot)
      ON l.from_slot = r.slot
    WHERE r.status = 'present'
),
link_status AS (
    SELECT c.snapshot_date, c.deployment_id, c.resource_id, c.slot, c.link, CASE WHEN c.has THEN c.target_id END AS target_id,
           CASE WHEN NOT c.has THEN 'absent'
                WHEN NOT EXISTS (SELECT 1 FROM snap x WHERE x.snapshot_date = c.snapshot_date AND x.resource_id = c.target_id) THEN 'dangling'
                WHEN NOT EXISTS (SELECT 1 FROM rec p WHERE p.status = 'present' AND p.snapshot_date = c.snapshot_date
                                 AND p.deployment_id = c.deployment_id AND p.slot = c.to_slot AND p.resource_id = c.target_id) THEN 'wrong_target'
                ELSE 'ok' END AS status
    FROM links_checked c
)
SELECT snapshot_date, deployment_id, resource_id, slot, link, target_id, status FROM link_status
