"""The rules of the standard landing zone, as plain data.

These values define what a correct deployment looks like. They are the
defaults of the operators; callers may pass other tables of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subnets carved from a network's first range, by fixed index 0 to 3.
SUBNET_NAMES = ["core", "data", "security", "AzureBastionSubnet"]

# Allowed values of the deployment variables, and the default used when a
# variable is omitted.
ENVIRONMENTS = ["dev", "test", "prod"]
LOCATIONS = ["Canada Central", "Canada East"]
LOCATION_ABBRS = ["ca", "ce"]
DEFAULT_ENVIRONMENT = "dev"
DEFAULT_LOCATION = "Canada Central"
DEFAULT_LOCATION_ABBR = "ca"

# Resource name templates: (slot, kind, name, parent slot). In names, {p} is
# the project abbreviation, {e} the environment and {l} the location
# abbreviation. A parent slot of 0 means top level (parent ''); "network"
# means the looked-up network, {x}-{e}-networking/{x}-{e}-vwan-spoke, where
# {x} is the licence plate.
TEMPLATES = [
    (1, "resource_group", "rg-{p}-core-{e}-{l}", 0),
    (2, "resource_group", "rg-{p}-security-{e}-{l}", 0),
    (3, "resource_group", "rg-{p}-data-{e}-{l}", 0),
    (4, "data_factory", "adf-{p}-{e}-{l}", 3),
    (5, "key_vault", "kv-{p}-{e}-{l}", 2),
    (6, "nic", "nic-{p}-jump-{e}-{l}", 1),
    (7, "vm", "vm-{p}-jump-{e}-{l}", 1),
    (8, "private_endpoint", "pe-{p}-adf-{e}-{l}", 3),
    (9, "nsg", "nsg-{p}-AzureBastionSubnet-{e}-{l}", 1),
    (10, "nsg", "nsg-{p}-core-{e}-{l}", 1),
    (11, "nsg", "nsg-{p}-data-{e}-{l}", 3),
    (12, "nsg", "nsg-{p}-security-{e}-{l}", 2),
    (13, "subnet", "core", "network"),
    (14, "subnet", "data", "network"),
    (15, "subnet", "security", "network"),
    (16, "subnet", "AzureBastionSubnet", "network"),
    (17, "resource_group", "rg-{p}-unmanaged-{e}-{l}", 0),
    (18, "storage", "stg{p}{e}tfstate{l}", 17),
    (19, "container", "tfstate", 18),
]
NETWORK_PARENT = "{x}-{e}-networking/{x}-{e}-vwan-spoke"
NETWORKING_GROUP = "{x}-{e}-networking"
NETWORK_NAME = "{x}-{e}-vwan-spoke"

# Settings baseline: (kind, setting, expected value), values as text with
# booleans in lower case.
BASELINE = [
    ("data_factory", "public_network_enabled", "false"),
    ("data_factory", "identity.type", "SystemAssigned"),
    ("key_vault", "enabled_for_disk_encryption", "true"),
    ("key_vault", "soft_delete_retention_days", "7"),
    ("key_vault", "enabled_for_deployment", "true"),
    ("key_vault", "purge_protection_enabled", "false"),
    ("key_vault", "network_acls.default_action", "Deny"),
    ("key_vault", "network_acls.bypass", "AzureServices"),
    ("key_vault", "sku_name", "standard"),
    ("nic", "ip_configuration.private_ip_address_allocation", "Dynamic"),
    ("vm", "size", "Standard_F2s_v2"),
    ("vm", "os_disk.caching", "ReadWrite"),
    ("vm", "os_disk.storage_account_type", "Standard_LRS"),
    ("vm", "image.publisher", "MicrosoftWindowsServer"),
    ("vm", "image.offer", "WindowsServer"),
    ("vm", "image.sku", "2016-Datacenter"),
    ("vm", "image.version", "latest"),
    ("private_endpoint", "subresource_names", "dataFactory"),
    ("private_endpoint", "is_manual_connection", "false"),
    ("storage", "sku", "Standard_LRS"),
    ("storage", "kind", "BlobStorage"),
    ("storage", "access_tier", "Hot"),
    ("storage", "allow_blob_public_access", "false"),
    ("storage", "default_action", "Deny"),
    ("storage", "bypass", "AzureServices"),
    ("storage", "min_tls_version", "TLS1_2"),
    ("storage", "allow_shared_key_access", "false"),
    ("container", "public_access", "off"),
]

# References between resources: (from slot, link name, to slot).
LINK_RULES = [
    (13, "nsg", 10),
    (14, "nsg", 11),
    (15, "nsg", 12),
    (16, "nsg", 9),
    (6, "subnet", 13),
    (7, "nic", 6),
    (8, "subnet", 14),
    (8, "service", 4),
]

# Pairs of a store policy field and the inventory setting that records it,
# by store kind.
POLICY_SETTING_PAIRS = [
    ("storage", "default_action", "default_action"),
    ("storage", "bypass", "bypass"),
    ("storage", "min_tls", "min_tls_version"),
    ("storage", "allow_shared_key", "allow_shared_key_access"),
    ("storage", "allow_anonymous", "allow_blob_public_access"),
    ("key_vault", "default_action", "network_acls.default_action"),
    ("key_vault", "bypass", "network_acls.bypass"),
    ("data_factory", "public_network", "public_network_enabled"),
]

# The role a caller needs on a state storage account.
STATE_STORE_ROLE = "Storage Blob Data Contributor"
# The role a service principal needs on each whole subscription.
SUBSCRIPTION_ROLE = "Contributor"

# Slots of the security groups, and the one whose rules are fixed; the others have none.
NSG_SLOTS = [9, 10, 11, 12]
BASTION_NSG_SLOT = 9
# Its rules: priority, direction, access, protocol, source, destination, source ports, destination ports.
BASTION_RULES = [
    (100, "Inbound", "Allow", "Tcp", "Internet", "*", "*", ["443"]),
    (200, "Inbound", "Allow", "Tcp", "GatewayManager", "*", "*", ["443"]),
    (300, "Inbound", "Allow", "Tcp", "VirtualNetwork", "VirtualNetwork", "*", ["8080", "5701"]),
    (400, "Inbound", "Allow", "Tcp", "AzureLoadBalancer", "*", "*", ["443"]),
    (500, "Outbound", "Allow", "Tcp", "*", "VirtualNetwork", "*", ["3389", "22"]),
    (600, "Outbound", "Allow", "Tcp", "VirtualNetwork", "VirtualNetwork", "*", ["8080", "5701"]),
    (700, "Outbound", "Allow", "Tcp", "*", "AzureCloud", "*", ["443"]),
    (800, "Outbound", "Allow", "Tcp", "*", "Internet", "*", ["80"]),
]

# Activity log operations that put and lift a lock.
LOCK_WRITE = "Microsoft.Authorization/locks/write"
LOCK_DELETE = "Microsoft.Authorization/locks/delete"


def render(template: str, p: Column, e: Column, l: Column, x: Column | None = None) -> Column:
    """Render a name template with column values."""
    parts: list[Column] = []
    rest = template
    values = {"p": p, "e": e, "l": l, "x": x}
    while rest:
        i = rest.find("{")
        if i < 0:
            parts.append(F.lit(rest))
            break
        if i > 0:
            parts.append(F.lit(rest[:i]))
        j = rest.index("}", i)
        parts.append(values[rest[i + 1 : j]])
        rest = rest[j + 1 :]
    return F.concat(*parts)
