WITH elems AS (
    SELECT DISTINCT network_id, trim(unnest(address_space)) AS r FROM networks
),
parsed AS (
    SELECT network_id, TRY_CAST(split_part(r, '/', 2) AS INTEGER) AS p,
           list_reduce(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM elems
    WHERE regexp_full_match(r, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
      AND list_max(list_transform(string_split(split_part(r, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
      AND TRY_CAST(split_part(r, '/', 2) AS INTEGER) <= 32
),
ranges AS (
    SELECT DISTINCT network_id, p, a - a % (1::BIGINT << (32 - p)) AS lo, a - a % (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi
    FROM parsed
),
named AS (
    SELECT *, concat_ws('.', (lo >> 24) & 255, (lo >> 16) & 255, (lo >> 8) & 255, lo & 255) || '/' || p AS cidr FROM ranges
)
SELECT x.network_id AS network_a, y.network_id AS network_b, x.cidr AS range_a, y.cidr AS range_b,
       least(x.hi, y.hi) - greatest(x.lo, y.lo) + 1 AS overlap
FROM named x JOIN named y ON x.network_id < y.network_id AND x.lo <= y.hi AND y.lo <= x.hi
