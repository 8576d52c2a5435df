WITH f AS (
    SELECT DISTINCT flow_id, network_id, protocol, src_ip, src_port, dst_ip, dst_port, ts, flow_state, packets, bytes FROM flow_logs
),
o AS (
    SELECT *, lag(ts) OVER w AS prev_ts
    FROM f WINDOW w AS (PARTITION BY network_id, protocol, src_ip, src_port, dst_ip, dst_port ORDER BY ts, flow_id)
),
s AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR flow_state = 'B' OR ts > prev_ts + INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY network_id, protocol, src_ip, src_port, dst_ip, dst_port ORDER BY ts, flow_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM o
)
SELECT network_id, protocol, src_ip, src_port, dst_ip, dst_port, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS records, sum(packets) AS packets, sum(bytes) AS bytes,
       coalesce(arg_max(flow_state, (ts, flow_id)) = 'E', false) AS closed
FROM s GROUP BY network_id, protocol, src_ip, src_port, dst_ip, dst_port, session_no
