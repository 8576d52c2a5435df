WITH
net_first AS (
    SELECT network_id, trim(address_space[1]) AS r FROM networks
),
net_parsed AS (
    SELECT network_id,
           TRY_CAST(split_part(r, '/', 2) AS INTEGER) AS p,
           list_reduce(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM net_first
    WHERE regexp_full_match(r, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
      AND list_max(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
      AND TRY_CAST(split_part(r, '/', 2) AS INTEGER) <= 30
),
nets AS (
    SELECT network_id, p, a - a % (1::BIGINT << (32 - p)) AS base FROM net_parsed
),
net_elems AS (
    SELECT network_id, trim(unnest(address_space)) AS r FROM networks
),
net_all AS (
    SELECT network_id,
           TRY_CAST(split_part(r, '/', 2) AS INTEGER) AS p,
           list_reduce(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM net_elems
    WHERE regexp_full_match(r, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
      AND list_max(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
      AND TRY_CAST(split_part(r, '/', 2) AS INTEGER) <= 32
),
vnet AS (
    SELECT network_id, a - a % (1::BIGINT << (32 - p)) AS lo, a - a % (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi FROM net_all
),
tag_text AS (
    SELECT DISTINCT tag, trim(cidr) AS c FROM service_tags
),
tag_parsed AS (
    SELECT tag,
           TRY_CAST(split_part(c, '/', 2) AS INTEGER) AS p,
           list_reduce(list_transform(string_split(split_part(c, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM tag_text
    WHERE regexp_full_match(c, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
      AND list_max(list_transform(string_split(split_part(c, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
      AND TRY_CAST(split_part(c, '/', 2) AS INTEGER) <= 32
),
tag_ranges AS (
    SELECT tag, a - a % (1::BIGINT << (32 - p)) AS lo, a - a % (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi FROM tag_parsed
),
flows_n AS (
    SELECT row_number() OVER () AS rid, *,
           trim(src_ip) AS s_t, trim(dst_ip) AS d_t
    FROM flow_logs
),
flows_a AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_t, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                 AND list_max(list_transform(string_split(s_t, '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
                THEN list_reduce(list_transform(string_split(s_t, '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) END AS s_addr,
           CASE WHEN regexp_full_match(d_t, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                 AND list_max(list_transform(string_split(d_t, '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
                THEN list_reduce(list_transform(string_split(d_t, '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) END AS d_addr
    FROM flows_n
),
flows_l AS (
    SELECT flows_a.*,
           CASE direction WHEN 'Inbound' THEN d_addr WHEN 'Outbound' THEN s_addr END AS l_addr,
           CASE direction WHEN 'Inbound' THEN d_t WHEN 'Outbound' THEN s_t END AS l_t,
           nets.base, nets.p
    FROM flows_a LEFT JOIN nets USING (network_id)
),
attributed AS (
    SELECT *,
           CASE WHEN l_addr IS NOT NULL THEN l_t END AS local_ip,
           CASE WHEN l_addr >= base AND l_addr <= base + (1::BIGINT << (32 - p)) - 1
                THEN ((l_addr - base) // (1::BIGINT << (30 - p)))::INTEGER END AS subnet_index
    FROM flows_l
),
attributed_named AS (
    SELECT *,
           ['core', 'data', 'security', 'AzureBastionSubnet'][subnet_index + 1] AS subnet,
           CASE WHEN p IS NOT NULL THEN concat_ws('.', (base >> 24) & 255, (base >> 16) & 255, (base >> 8) & 255, base & 255) || '/' || p END AS network_cidr,
           CASE WHEN subnet_index IS NOT NULL THEN
               concat_ws('.', ((base + subnet_index * (1::BIGINT << (30 - p))) >> 24) & 255,
                              ((base + subnet_index * (1::BIGINT << (30 - p))) >> 16) & 255,
                              ((base + subnet_index * (1::BIGINT << (30 - p))) >> 8) & 255,
                              (base + subnet_index * (1::BIGINT << (30 - p))) & 255) || '/' || (p + 2) END AS subnet_cidr
    FROM attributed
),
src_hits AS (
    SELECT f.rid, t.tag FROM attributed_named f JOIN tag_ranges t ON f.s_addr BETWEEN t.lo AND t.hi
    UNION
    SELECT f.rid, 'VirtualNetwork' FROM attributed_named f JOIN vnet v ON f.network_id = v.network_id AND f.s_addr BETWEEN v.lo AND v.hi
),
dst_hits AS (
    SELECT f.rid, t.tag FROM attributed_named f JOIN tag_ranges t ON f.d_addr BETWEEN t.lo AND t.hi
    UNION
    SELECT f.rid, 'VirtualNetwork' FROM attributed_named f JOIN vnet v ON f.network_id = v.network_id AND f.d_addr BETWEEN v.lo AND v.hi
),
src_tagset AS (SELECT rid, list_sort(list(DISTINCT tag)) AS tags FROM src_hits GROUP BY rid),
dst_tagset AS (SELECT rid, list_sort(list(DISTINCT tag)) AS tags FROM dst_hits GROUP BY rid),
tagged AS (
    SELECT f.*, coalesce(s.tags, []::VARCHAR[]) AS src_tags, coalesce(d.tags, []::VARCHAR[]) AS dst_tags
    FROM attributed_named f LEFT JOIN src_tagset s USING (rid) LEFT JOIN dst_tagset d USING (rid)
),
rule_prefix AS (
    SELECT *,
           coalesce(destination_port_ranges, CASE WHEN destination_port_range IS NOT NULL THEN [destination_port_range] END) AS dst_spec
    FROM security_rules
),
rule_hits AS (
    SELECT t.rid, r.priority, r.name, r.access
    FROM tagged t JOIN rule_prefix r
      ON r.nsg = t.subnet AND r.direction = t.direction
     AND (r.protocol = '*' OR r.protocol = t.protocol)
     AND (r.source_address_prefix = '*' OR list_contains(t.src_tags, r.source_address_prefix))
     AND (r.destination_address_prefix = '*' OR list_contains(t.dst_tags, r.destination_address_prefix))
     AND (trim(r.source_port_range) = '*'
          OR (t.src_port IS NOT NULL AND regexp_full_match(trim(r.source_port_range), '[0-9]{1,5}') AND t.src_port = TRY_CAST(trim(r.source_port_range) AS INTEGER))
          OR (t.src_port IS NOT NULL AND regexp_full_match(trim(r.source_port_range), '[0-9]{1,5}-[0-9]{1,5}')
              AND t.src_port BETWEEN TRY_CAST(split_part(trim(r.source_port_range), '-', 1) AS INTEGER) AND TRY_CAST(split_part(trim(r.source_port_range), '-', 2) AS INTEGER)))
     AND len(list_filter(r.dst_spec, lambda e:
            trim(e) = '*'
            OR (t.dst_port IS NOT NULL AND regexp_full_match(trim(e), '[0-9]{1,5}') AND t.dst_port = TRY_CAST(trim(e) AS INTEGER))
            OR (t.dst_port IS NOT NULL AND regexp_full_match(trim(e), '[0-9]{1,5}-[0-9]{1,5}')
                AND t.dst_port BETWEEN TRY_CAST(split_part(trim(e), '-', 1) AS INTEGER) AND TRY_CAST(split_part(trim(e), '-', 2) AS INTEGER)))) > 0
),
first_hit AS (
    SELECT rid, min(priority) AS priority FROM rule_hits GROUP BY rid
),
classified AS (
    SELECT t.*, h.priority, h.name AS rule_name,
           CASE WHEN t.subnet IS NULL THEN 'Unattributed' WHEN h.priority IS NULL THEN 'NoMatch' ELSE h.access END AS verdict
    FROM tagged t
    LEFT JOIN (SELECT rh.* FROM rule_hits rh JOIN first_hit fh USING (rid, priority)) h
      ON t.rid = h.rid AND t.subnet IS NOT NULL
),
edits AS (
    SELECT store_id, trim(ip) AS ip, ts, edit_id, action FROM firewall_edits
),
marked AS (
    SELECT *,
           last_value(CASE WHEN action IN ('add', 'remove') THEN action END IGNORE NULLS)
               OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM edits
),
changes AS (
    SELECT store_id, ip, ts, edit_id, action FROM marked
    WHERE (action = 'add' AND coalesce(before, 'remove') <> 'add') OR (action = 'remove' AND before = 'add')
),
paired AS (
    SELECT *, lead(ts) OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id) AS next_ts FROM changes
),
intervals AS (
    SELECT store_id, ip, ts AS valid_from, next_ts AS valid_to FROM paired
    WHERE action = 'add' AND (next_ts IS NULL OR next_ts <> ts)
),
req AS (
    SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM store_requests)
),
on_list AS (
    SELECT DISTINCT r.rid FROM req r JOIN intervals i
      ON i.store_id = r.store_id AND i.ip = trim(r.client_ip) AND i.valid_from <= r.ts AND (i.valid_to IS NULL OR r.ts < i.valid_to)
),
gated AS (
    SELECT r.*, p.store_id AS p_store, p.private_endpoint, p.public_network, p.bypass, p.default_action, p.min_tls,
           p.allow_shared_key, p.allow_anonymous,
           CASE
               WHEN p.store_id IS NULL THEN 'no_policy'
               WHEN p.private_endpoint AND r.via_private_endpoint THEN 'private_endpoint'
               WHEN NOT p.public_network THEN 'public_disabled'
               WHEN p.bypass = 'AzureServices' AND r.trusted_service THEN 'bypass'
               WHEN o.rid IS NOT NULL THEN 'allowlist'
               WHEN p.default_action = 'Deny' THEN 'default_deny'
               ELSE 'default_allow'
           END AS gate
    FROM req r LEFT JOIN store_policies p ON p.store_id = r.store_id LEFT JOIN on_list o ON o.rid = r.rid
),
judged AS (
    SELECT *,
           CASE
               WHEN min_tls IS NOT NULL AND (tls_version IS NULL
                    OR TRY_CAST(split_part(tls_version, '.', 1) AS INTEGER) < TRY_CAST(split_part(min_tls, '.', 1) AS INTEGER)
                    OR (TRY_CAST(split_part(tls_version, '.', 1) AS INTEGER) = TRY_CAST(split_part(min_tls, '.', 1) AS INTEGER)
                        AND TRY_CAST(split_part(tls_version, '.', 2) AS INTEGER) < TRY_CAST(split_part(min_tls, '.', 2) AS INTEGER))) THEN 'tls'
               WHEN allow_shared_key = false AND auth_type = 'shared_key' THEN 'shared_key'
               WHEN allow_anonymous = false AND auth_type = 'anonymous' THEN 'anonymous'
           END AS auth_fail
    FROM gated
)
, verdicts AS (
SELECT request_id, ts, store_id, client_ip, status_code, operation, auth_type,
       CASE WHEN gate = 'no_policy' THEN NULL
            WHEN gate IN ('public_disabled', 'default_deny') THEN false
            WHEN auth_fail IS NOT NULL THEN false
            ELSE true END AS allowed,
       CASE WHEN gate IN ('no_policy', 'public_disabled', 'default_deny') THEN gate
            ELSE coalesce(auth_fail, gate) END AS reason
FROM judged
),
baseline(kind, setting, expected) AS (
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
, settings_diff AS (
    SELECT s.snapshot_date, s.resource_id, s.deployment_id, b.setting,
           CASE WHEN NOT list_contains(map_keys(s.settings), b.setting) THEN 'absent' ELSE 'changed' END AS status
    FROM snap s JOIN baseline b ON b.kind = s.kind
    WHERE NOT list_contains(map_keys(s.settings), b.setting) OR s.settings[b.setting] IS DISTINCT FROM b.expected
),
variables AS (
    SELECT deployment_id, list_filter([
               CASE WHEN coalesce(environment, 'dev') NOT IN ('dev', 'test', 'prod') THEN 'bad_environment' END,
               CASE WHEN coalesce(location, 'Canada Central') NOT IN ('Canada Central', 'Canada East') THEN 'bad_location' END,
               CASE WHEN coalesce(location_abbr, 'ca') NOT IN ('ca', 'ce') THEN 'bad_location_abbr' END], lambda x: x IS NOT NULL) AS violations
    FROM deployments
),
needs AS (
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
findings AS (
    SELECT deployment_id, NULL::DATE AS snapshot_date, NULL::BIGINT AS resource_id, NULL::INTEGER AS slot, 'variables' AS check_kind, unnest(violations) AS finding FROM variables
    UNION ALL
    SELECT deployment_id, snapshot_date, resource_id, slot, 'presence', status FROM rec WHERE status <> 'present'
    UNION ALL
    SELECT d.deployment_id, d.snapshot_date, d.resource_id, p.slot, 'setting', d.setting || ':' || d.status
    FROM settings_diff d LEFT JOIN rec p ON p.status = 'present' AND p.snapshot_date = d.snapshot_date AND p.resource_id = d.resource_id
    UNION ALL
    SELECT deployment_id, snapshot_date, resource_id, slot, 'link', link || ':' || status FROM link_status WHERE status <> 'ok'
),
internet AS (
    SELECT network_id, count(DISTINCT flow_id) AS n FROM classified
    WHERE direction = 'Inbound' AND verdict = 'Allow' AND list_contains(src_tags, 'Internet') GROUP BY ALL
),
breaches AS (
    SELECT p.deployment_id, count(*) AS n FROM verdicts v JOIN store_policies p USING (store_id)
    WHERE v.allowed = false AND v.status_code < 400 GROUP BY ALL
),
grant_gaps AS (
    SELECT p.deployment_id, count(*) AS n FROM missing m
    JOIN store_policies p ON p.kind = 'storage' AND ends_with(m.scope, '/storageAccounts/' || p.store_name) GROUP BY ALL
)
SELECT d.deployment_id, coalesce(i.n, 0) AS internet_allowed_flows, coalesce(b.n, 0) AS policy_breaches,
       coalesce(g.n, 0) AS missing_grants, (SELECT count(*) FROM findings f WHERE f.deployment_id = d.deployment_id) AS findings
FROM deployments d LEFT JOIN internet i ON i.network_id = d.network_id
LEFT JOIN breaches b ON b.deployment_id = d.deployment_id LEFT JOIN grant_gaps g ON g.deployment_id = d.deployment_id
