WITH n AS (
    SELECT network_id, trim(address_space[1]) AS r FROM networks
),
p AS (
    SELECT network_id, TRY_CAST(split_part(r, '/', 2) AS INTEGER) AS plen,
           list_reduce(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM n
    WHERE regexp_full_match(r, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
      AND list_max(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
      AND TRY_CAST(split_part(r, '/', 2) AS INTEGER) <= 30
),
b AS (
    SELECT network_id, plen, a - a % (1::BIGINT << (32 - plen)) AS base, 1::BIGINT << (30 - plen) AS size FROM p
),
s AS (
    SELECT b.*, i, base + i * size AS first, base + i * size + size - 1 AS last FROM b, range(4) t(i)
)
SELECT network_id,
       concat_ws('.', (base >> 24) & 255, (base >> 16) & 255, (base >> 8) & 255, base & 255) || '/' || plen AS network_cidr,
       i::INTEGER AS subnet_index, ['core', 'data', 'security', 'AzureBastionSubnet'][i + 1] AS subnet,
       concat_ws('.', (first >> 24) & 255, (first >> 16) & 255, (first >> 8) & 255, first & 255) || '/' || (plen + 2) AS subnet_cidr,
       concat_ws('.', (first >> 24) & 255, (first >> 16) & 255, (first >> 8) & 255, first & 255) AS first_ip,
       concat_ws('.', (last >> 24) & 255, (last >> 16) & 255, (last >> 8) & 255, last & 255) AS last_ip,
       size
FROM s
