WITH baseline(kind, setting, expected) AS (
    VALUES ('data_factory', 'public_network_enabled', 'false'), ('data_factory', 'identity.type', 'SystemAssigned'),
           ('key_vault', 'enabled_for_disk_encryption', 'true'), ('key_vault', 'soft_delete_retention_days', '7'),
           ('key_vault', 'enabled_for_deployment', 'true'), ('key_vault', 'purge_protection_enabled', 'false'),
           ('key_vault', 'network_acls.default_action', 'Deny'), ('key_vault', 'network_acls.bypass', 'AzureServices'),
           ('key_vault', 'sku_name', 'standard'), ('nic', 'ip_configuration.private_ip_address_allocation', 'Dynamic'),
           ('vm', 'size', 'Standard_F2s_v2'), ('vm', 'os_disk.caching', 'ReadWrite'),
           ('vm', 'os_disk.storage_account_type', 'Standard_LRS'), ('vm', 'image.publisher', 'MicrosoftWindowsServer'),
           ('vm', 'image.offer', 'WindowsServer'), ('vm', 'image.sku', '2016-Datacenter'), ('vm', 'image.version', 'latest'),
           ('private_endpoint', 'subresource_names', 'dataFactory'), ('private_endpoint', 'is_manual_connection', 'false'),
           ('storage', 'sku', 'Standard_LRS'), ('storage', 'kind', 'BlobStorage'), ('storage', 'access_tier', 'Hot'),
           ('storage', 'allow_blob_public_access', 'false'), ('storage', 'default_action', 'Deny'),
           ('storage', 'bypass', 'AzureServices'), ('storage', 'min_tls_version', 'TLS1_2'),
           ('storage', 'allow_shared_key_access', 'false'), ('container', 'public_access', 'off')
),
templates(slot, kind, name, parent_slot) AS (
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
, needs AS (
    SELECT DISTINCT
           CASE WHEN account_type IN ('user', 'servicePrincipal') AND object_id IS NOT NULL THEN object_id END AS principal,
           scope, required_role AS role
    FROM sign_ins
),
missing AS (
    SELECT principal, scope, role, 'missing' AS status FROM needs n
    WHERE principal IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.principal_id = n.principal AND g.scope = n.scope AND g.role_name = n.role)
),
by_account AS (
    SELECT regexp_extract(scope, '/storageAccounts/([^/]+)$', 1) AS account, count(*) AS n FROM missing GROUP BY ALL
),
bad_settings AS (
    SELECT DISTINCT r.deployment_id, r.snapshot_date
    FROM rec r JOIN snap s ON s.snapshot_date = r.snapshot_date AND s.resource_id = r.resource_id
    JOIN baseline b ON b.kind = s.kind
    WHERE r.status = 'present' AND r.slot IN (18, 19)
      AND (NOT list_contains(map_keys(s.settings), b.setting) OR s.settings[b.setting] IS DISTINCT FROM b.expected)
),
grid AS (
    SELECT e.deployment_id, d.snapshot_date, e.name AS account FROM expected e, (SELECT DISTINCT snapshot_date FROM snap) d
    WHERE e.slot = 18
)
, flags AS (
    SELECT g.deployment_id, g.snapshot_date,
           EXISTS (SELECT 1 FROM rec r WHERE r.deployment_id = g.deployment_id AND r.snapshot_date = g.snapshot_date AND r.status = 'present' AND r.slot = 17) AS group_ok,
           EXISTS (SELECT 1 FROM rec r WHERE r.deployment_id = g.deployment_id AND r.snapshot_date = g.snapshot_date AND r.status = 'present' AND r.slot = 18) AS account_ok,
           EXISTS (SELECT 1 FROM rec r WHERE r.deployment_id = g.deployment_id AND r.snapshot_date = g.snapshot_date AND r.status = 'present' AND r.slot = 19) AS container_ok,
           NOT EXISTS (SELECT 1 FROM bad_settings b WHERE b.deployment_id = g.deployment_id AND b.snapshot_date = g.snapshot_date) AS settings_ok,
           coalesce((SELECT n FROM by_account a WHERE a.account = g.account), 0) AS missing_grants
    FROM grid g
)
SELECT *, group_ok AND account_ok AND container_ok AND settings_ok AND missing_grants = 0 AS ready FROM flags
