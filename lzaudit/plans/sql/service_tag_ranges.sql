WITH t AS (
    SELECT tag, trim(cidr) AS cidr, count(*) AS copies FROM service_tags GROUP BY ALL
),
p AS (
    SELECT *,
           regexp_full_match(cidr, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}')
           AND coalesce(list_max(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255, false)
           AND coalesce(TRY_CAST(split_part(cidr, '/', 2) AS INTEGER) <= 32, false) AS valid,
           TRY_CAST(split_part(cidr, '/', 2) AS INTEGER) AS plen,
           list_reduce(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda o: TRY_CAST(o AS BIGINT)), lambda x, y: x * 256 + y) AS a
    FROM t
)
SELECT tag, cidr, valid,
       CASE WHEN valid THEN plen END AS prefix_len,
       CASE WHEN valid THEN a - a % (1::BIGINT << (32 - plen)) END AS first_ip,
       CASE WHEN valid THEN a - a % (1::BIGINT << (32 - plen)) + (1::BIGINT << (32 - plen)) - 1 END AS last_ip,
       copies
FROM p
