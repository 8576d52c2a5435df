WITH f AS (
    SELECT DISTINCT * FROM flow_logs
),
r AS (
    SELECT *, trim(CASE direction WHEN 'Inbound' THEN src_ip WHEN 'Outbound' THEN dst_ip END) AS remote FROM f
)
SELECT network_id, direction, date_trunc('hour', ts) AS hour, count(*) AS flows, sum(packets) AS packets,
       sum(bytes) AS bytes,
       count(DISTINCT CASE WHEN regexp_full_match(remote, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                            AND list_max(list_transform(string_split(remote, '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
                           THEN remote END) AS remotes
FROM r GROUP BY ALL
