WITH f AS (
    SELECT DISTINCT flow_id, network_id, ts, dst_port, trim(src_ip) AS src_ip, trim(dst_ip) AS dst_ip FROM flow_logs
    WHERE direction = 'Inbound' AND dst_port IS NOT NULL
      AND regexp_full_match(trim(src_ip), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND list_max(list_transform(string_split(trim(src_ip), '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
)
SELECT network_id, src_ip, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(DISTINCT dst_port) AS ports,
       count(*) AS flows, count(DISTINCT dst_ip) AS hosts
FROM f GROUP BY ALL HAVING count(DISTINCT dst_port) >= 20
