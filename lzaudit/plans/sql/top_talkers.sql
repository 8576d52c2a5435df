WITH f AS (
    SELECT DISTINCT * FROM flow_logs
),
r AS (
    SELECT *, trim(CASE direction WHEN 'Inbound' THEN src_ip WHEN 'Outbound' THEN dst_ip END) AS remote FROM f
),
per AS (
    SELECT network_id, remote AS remote_ip, sum(coalesce(bytes, 0)) AS bytes, count(*) AS flows FROM r
    WHERE regexp_full_match(remote, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND list_max(list_transform(string_split(remote, '.'), lambda o: TRY_CAST(o AS INTEGER))) <= 255
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY bytes DESC, flows DESC, remote_ip) AS rank FROM per
)
SELECT network_id, rank::INTEGER AS rank, remote_ip, bytes, flows FROM ranked WHERE rank <= 10
