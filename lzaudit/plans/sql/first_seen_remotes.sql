WITH f AS (
    SELECT DISTINCT flow_id, network_id, ts, trim(CASE direction WHEN 'Inbound' THEN src_ip WHEN 'Outbound' THEN dst_ip END) AS remote_ip
    FROM flow_logs
),
v AS (
    SELECT * FROM f
    WHERE regexp_full_match(remote_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND list_max(list_transform(string_split(remote_ip, '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
),
firsts AS (
    SELECT network_id, remote_ip, min(ts) AS first_ts FROM v GROUP BY ALL
)
SELECT network_id, remote_ip, CAST(first_ts AS DATE) AS first_day, first_ts,
       (SELECT count(*) FROM v WHERE v.network_id = firsts.network_id AND v.remote_ip = firsts.remote_ip
                                  AND CAST(v.ts AS DATE) = CAST(firsts.first_ts AS DATE)) AS flows_first_day
FROM firsts
