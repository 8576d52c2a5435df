SELECT flow_id, ts, network_id, direction, protocol, src_ip, src_port, dst_ip, dst_port, flow_state, packets, bytes,
       received_at, count(*) AS copies
FROM flow_logs GROUP BY ALL
