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
snap AS (
    SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots
),
checked AS (
    SELECT s.snapshot_date, s.resource_id, s.kind, b.setting, b.expected,
           list_contains(map_keys(s.settings), b.setting) AS has, s.settings[b.setting] AS actual
    FROM snap s JOIN baseline b ON b.kind = s.kind
)
SELECT snapshot_date, resource_id, kind, setting, expected, CASE WHEN has THEN actual END AS actual,
       CASE WHEN NOT has THEN 'absent' ELSE 'changed' END AS status
FROM checked WHERE NOT has OR actual IS DISTINCT FROM expected
