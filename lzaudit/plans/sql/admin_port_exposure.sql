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
)
, once AS (
    SELECT DISTINCT flow_id, ts, network_id, subnet, direction, s_t, s_addr, dst_port, verdict FROM classified
),
outside AS (
    SELECT o.* FROM once o
    WHERE o.s_addr IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM vnet v WHERE v.network_id = o.network_id AND o.s_addr BETWEEN v.lo AND v.hi)
)
SELECT network_id, subnet, dst_port, s_t AS src_ip, count(*) AS flows,
       count(*) FILTER (WHERE verdict = 'Allow') AS allowed_flows, min(ts) AS first_ts, max(ts) AS last_ts
FROM outside
WHERE direction = 'Inbound' AND dst_port IN (22, 3389) AND subnet IS NOT NULL AND verdict IN ('Allow', 'NoMatch')
GROUP BY ALL
