WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
pairs(kind, field, skey) AS (
    VALUES ('storage', 'default_action', 'default_action'), ('storage', 'bypass', 'bypass'),
           ('storage', 'min_tls', 'min_tls_version'), ('storage', 'allow_shared_key', 'allow_shared_key_access'),
           ('storage', 'allow_anonymous', 'allow_blob_public_access'), ('key_vault', 'default_action', 'network_acls.default_action'),
           ('key_vault', 'bypass', 'network_acls.bypass'), ('data_factory', 'public_network', 'public_network_enabled')
),
pv AS (
    SELECT p.store_id, p.kind, x.field, x.skey,
           CASE x.field WHEN 'default_action' THEN p.default_action WHEN 'bypass' THEN p.bypass
                        WHEN 'min_tls' THEN 'TLS' || replace(p.min_tls, '.', '_')
                        WHEN 'allow_shared_key' THEN CAST(p.allow_shared_key AS VARCHAR)
                        WHEN 'allow_anonymous' THEN CAST(p.allow_anonymous AS VARCHAR)
                        WHEN 'public_network' THEN CAST(p.public_network AS VARCHAR) END AS policy_value
    FROM store_policies p JOIN pairs x ON x.kind = p.kind
)
SELECT pv.store_id, s.snapshot_date, pv.field, pv.kind, pv.policy_value,
       CASE WHEN list_contains(map_keys(s.settings), pv.skey) THEN s.settings[pv.skey] END AS recorded_value
FROM pv JOIN snap s ON s.resource_id = pv.store_id
WHERE pv.policy_value IS NOT NULL
  AND (NOT list_contains(map_keys(s.settings), pv.skey) OR s.settings[pv.skey] IS DISTINCT FROM pv.policy_value)
